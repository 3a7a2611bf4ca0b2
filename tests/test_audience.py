"""Tests for joining posts to the accounts that react to them."""

import pytest

from chattermap.operators.audience import account_interests
from chattermap.operators.cleaning import dedup_posts, dedup_reactions
from chattermap.operators.encoders import build_token_encoder
from chattermap.sources.inputs import Dataset
from tests import datasets
from tests.support import get_physical_plan, rows_of


@pytest.mark.parametrize("cheap", [True, False])
def test_short_posts_are_shuffled_as_text_only_with_cheap_encoder(
    spark, tmp_path, cheap
):
    texts = {
        "short": "cats and more cats",
        "long": "dogs " * 500,
        "blank": "no known word here",
    }
    data_dir = datasets.write(
        tmp_path,
        posts=[(1, key, text, 0, None) for key, text in texts.items()],
        reactions=[*((key, "Like", 0, 7) for key in texts), ("long", "Recast", 0, 7)],
        token_vectors=[("cats", [1.0, 0.0]), ("dogs", [0.0, 1.0])],
    )
    data = Dataset(spark, data_dir)
    encoder = build_token_encoder(data.token_vectors)
    encoder.cheap &= cheap
    interests_df = account_interests(
        dedup_posts(data.posts), dedup_reactions(data.account_reactions), encoder
    )
    plan = get_physical_plan(interests_df)
    assert (
        plan.index("ArrowEvalPython") < plan.rindex("Exchange hashpartitioning(fid")
    ) == cheap
    assert rows_of(interests_df) == [(7, 5, [0.2, 0.8])]
