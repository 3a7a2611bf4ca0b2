"""Small synthetic test corpora and brute-force reference implementations."""

import itertools
import random
import re
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "kept possible document copy digest length shard block score ids _page".split()
)

# Synthetic edge cases: unusual whitespace, special tokens, combining marks, emoji and letters
# from recent Unicode versions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    " a",
    "a ",
    "one two",
    "one\ttwo",
    "one \r\n two",
    "ONE two",
    "one\u00a0two",
    "It's  they'RE, we'll.\n\n\nEnd.   ",
    "a \u00a0 b\u3000 c\u2003, d\x85 e\x1c f\u180e g",
    "<|endoftext|>",
    "x  <|endoftext|>\n\n<|startoftext|> y.<|endoftext|>.",
    "e\u0301 \u0301a Ünï İ ΣΑΣ. \x00 \ufffd",
    "数字。文字！ 👩\u200d👩\u200d👧 ½ ² \u0870, a\U0001e4d0.",
    "1,234.5 ... !.,a.,b A-b/C!!",
    "z" * 5000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with a heavy-tailed word frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_rng = random.Random(int(rng.paretovariate(0.25)))
        return "".join(word_rng.choices(ascii_lowercase, k=word_rng.randint(2, 9)))

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, extreme ids, a duplicate and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 60_000), generate_text(2, 300)],
            start=-3,
        )
    )
    return [
        *rows,
        rows[-1],
        (2**63 - 1, generate_text(3, 40)),
        (-(2**63), "one two"),
        (None, "no id"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def normalize_rows(rows: list[tuple]) -> list[tuple[int, str]]:
    """Drop null ids and treat null text as empty, as the operators do, then sort the rows."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def split_words(text: str) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowered = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def get_shingles(text: str) -> set[tuple[str, ...]]:
    """Return the five-word shingles of a text. A text of one to four words is a single shingle."""
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows: list[tuple], threshold: str) -> dict[int, int]:
    """Map each id to the minimum id in its component, using all-pairs Jaccard similarity."""
    shingles_by_id = {
        doc_id: get_shingles(text) for doc_id, text in normalize_rows(rows)
    }
    components, min_similarity = {
        doc_id: doc_id for doc_id in shingles_by_id
    }, Fraction(threshold)
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles_by_id.items(), 2
    ):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return components


def make_near_duplicate_rows() -> list[tuple]:
    """Build edge cases, a dense cluster, a long chain, templated pages and unrelated documents."""
    base = generate_text(10, 160)
    boilerplate = generate_text(11, 70)
    chain_words = generate_text(12, 900).split()
    texts = [
        *(edited(base, seed, 1 + seed % 4) for seed in range(220)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 700, 9)),
        *(
            f"{boilerplate} {generate_text(seed, seed % 25)}"
            for seed in range(100, 200)
        ),
        *(generate_text(seed, 80) for seed in range(200, 240)),
        *[base.upper()] * 30,
    ]
    random.Random(0).shuffle(texts)
    return make_edge_case_rows() + list(enumerate(texts, start=1000))
