"""End-to-end pipeline: rank, embed, cluster and map authors, select posts and label clusters."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.operators import labelling
from chattermap.operators.answer_store import ReplyCache
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.embeddings import user_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.engagement import engagement_counts
from chattermap.operators.model_clients import (
    ModelClient,
    get_earliest_run,
    build_replay_client,
)
from chattermap.operators.profiling import profile_dataset
from chattermap.operators.prompts import build_topic_prompts
from chattermap.operators.ranking import MIN_POSTS, TOP_USERS
from chattermap.operators.representatives import POSTS_PER_CLUSTER, representative_posts
from chattermap.operators.sweep import choose_clustering
from chattermap.operators.timelines import filter_posts_by_authors
from chattermap.operators.tsne import with_tsne_coordinates
from chattermap.operators.vector_set import SEED
from chattermap.plans.embeddings import resolve_encoder
from chattermap.plans.geometry import with_plot_attributes
from chattermap.plans.publishing import PublishedRun
from chattermap.plans.ranking import rank_authors
from chattermap.sources.inputs import Dataset
from chattermap.sources.stages import Stage, StageStore, Tables
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

STAGES = ("ranking", "embedding", "clustering", "representatives", "topics")
_POST_COLUMNS = ("fid", "hash", "post_key", "text", "has_text", "datetime")


@dataclass(frozen=True)
class Options:
    """Configuration for an analysis run.

    The ``top_users`` most popular authors with at least ``min_posts`` posts are analysed.
    ``clusters`` sets the number of clusters; if unset, the value from 5 to 20 with the best
    silhouette score is used. Each cluster's prompt includes ``posts_per_cluster`` posts. Results
    are deterministic for the same inputs and ``seed``.
    """

    top_users: int = TOP_USERS
    min_posts: int = MIN_POSTS
    clusters: int | None = None
    posts_per_cluster: int = POSTS_PER_CLUSTER
    seed: int = SEED


@dataclass(frozen=True)
class AnalysisResult:
    """The output tables of all stages, keyed by name, and the names of the reused stages."""

    tables: Tables
    reused: tuple[str, ...]

    def authors(self) -> DataFrame:
        """Join the results of all stages into one row per embedded author."""
        scores = self.tables["top_users"].selectExpr(
            "fid AS user_id", "popularity_score"
        )
        post_counts = (
            self.tables["representative_posts"]
            .groupBy(F.expr("fid AS user_id"))
            .count()
        )
        authors = self.tables["map_coordinates"].join(scores, "user_id")
        authors = authors.join(post_counts, "user_id", "left")
        if "model_answers" in self.tables:
            themes = labelling.theme_summary(self.tables["model_answers"])
            authors = authors.join(themes, "cluster", "left")
        else:
            null_string = F.lit(None).cast("string")
            authors = authors.withColumns({"theme": null_string, "topics": null_string})
        return authors.selectExpr(
            "user_id",
            "popularity_score",
            "cast_count",
            "cluster",
            "x",
            "y",
            "coalesce(count, 0) AS representative_count",
            "theme",
            "topics",
        )


class TopicAnalysis:
    """A single run of the five-stage pipeline against an output directory.

    Each stage is checkpointed on completion. Stages listed in ``reuse`` are loaded from their
    checkpoints if the input files, encoder and options are unchanged. Labelling is skipped without
    a ``client``. The previous run's reports remain published until this run completes.
    """

    def __init__(
        self,
        data: Dataset,
        output: Output,
        options: Options = Options(),
        encoder: Encoder | None = None,
        client: ModelClient | None = None,
        reuse: Collection[str] = (),
    ):
        if unknown := set(reuse).difference(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        self.data = data
        self.output = output
        self.options = options
        self.client = client
        self.reuse = reuse
        self.store = StageStore(data.spark, f"{output.folder}/stages")
        self._given_encoder = encoder

    def run(self) -> AnalysisResult:
        """Validate the inputs, compute or load each stage, and then publish all reports at once."""
        published = PublishedRun(self.output)
        published.recover()
        profile = profile_dataset(self.data.posts, self.data.reactions).first()
        logger.info("Inputs: %s", profile.asDict())
        ranking = self.ranking()
        embedding = self.embedding(ranking)

        def run_downstream() -> list[Stage]:
            clustering = self.clustering(embedding)
            representatives = self.representatives(ranking, embedding, clustering)
            return [clustering, representatives, self.topics(representatives)]

        downstream, layout = run_concurrently(
            self.data.spark, [run_downstream, partial(self.map, embedding)]
        )
        stages = {
            stage.name: stage for stage in (ranking, embedding, *downstream, layout)
        }
        tables = {
            name: table
            for stage in stages.values()
            for name, table in stage.tables.items()
        }
        tables["map_coordinates"] = with_plot_attributes(
            tables["author_spots"], tables["user_clusters"]
        )
        published.replace(stages, tables)
        return AnalysisResult(
            tables, tuple(name for name in STAGES if stages[name].reused)
        )

    def ranking(self) -> Stage:
        """Rank the most popular authors and compute per-post engagement for downstream stages."""
        top_n = self.options.top_users
        min_posts = self.options.min_posts

        def compute() -> Tables:
            counts = materialize(
                engagement_counts(self.data.posts, self.data.reactions)
            )
            ranked = rank_authors(self.data, top_n, min_posts, counts)
            return {"top_users": ranked, "engagement_counts": counts}

        inputs = self.data.describe()
        return self._stage(
            "ranking", compute, inputs=inputs, count=top_n, min_posts=min_posts
        )

    def embedding(self, ranking: Stage) -> Stage:
        """Select the ranked authors' usable posts and compute each author's mean embedding.

        No downstream stage reads the source data.
        """

        def compute() -> Tables:
            loads = self.data.post_loads
            posts = filter_usable_posts(
                filter_posts_by_authors(
                    self.data.posts, ranking.tables["top_users"], loads
                )
            )
            posts = materialize(posts.select(*_POST_COLUMNS))
            vectors = user_embeddings(posts, self._encoder, loads)
            return {"author_posts": posts, "user_embeddings": vectors}

        encoder_name = self._encoder.name
        return self._stage(
            "embedding", compute, after=ranking.fingerprint, encoder=encoder_name
        )

    def clustering(self, embedding: Stage) -> Stage:
        """Compute cluster assignments and centers, plus silhouette scores if a sweep is run."""
        num_clusters = self.options.clusters
        seed = self.options.seed

        def compute() -> Tables:
            vectors = embedding.tables["user_embeddings"]
            model, sweep = choose_clustering(vectors, num_clusters, seed)
            return {
                "user_clusters": model.assign(vectors).select(
                    "user_id", "cluster", "cast_count"
                ),
                "cluster_centers": model.center_table(self.data.spark),
                **({"silhouette_scores": sweep.score_table()} if sweep else {}),
            }

        upstream = embedding.fingerprint
        return self._stage(
            "clustering", compute, after=upstream, clusters=num_clusters, seed=seed
        )

    def map(self, embedding: Stage) -> Stage:
        """Compute the authors' t-SNE coordinates.

        No other stage depends on them and clustering does not affect them, so they are checkpointed
        separately. They are eligible for reuse whenever ``reuse`` includes ``clustering``.
        """
        seed = self.options.seed

        def compute() -> Tables:
            vectors = embedding.tables["user_embeddings"]
            return {"author_spots": with_tsne_coordinates(vectors, seed=seed)}

        settings = {"after": embedding.fingerprint, "seed": seed}
        return self.store.run(
            "map", settings, compute, reuse="clustering" in self.reuse
        )

    def representatives(
        self, ranking: Stage, embedding: Stage, clustering: Stage
    ) -> Stage:
        """Select representative posts for each cluster."""
        count = self.options.posts_per_cluster
        seed = self.options.seed
        members = clustering.tables["user_clusters"]
        centers = clustering.tables["cluster_centers"]
        # If the embedding stage was reused, ``post_loads`` has not been needed yet, so measure
        # skew on the much smaller set of selected posts instead.
        loads = None if embedding.reused else self.data.post_loads

        def compute() -> Tables:
            posts = embedding.tables["author_posts"]
            counts = ranking.tables["engagement_counts"]
            selected_posts = representative_posts(
                posts, counts, members, centers, self._encoder, count, seed, loads
            )
            return {"representative_posts": selected_posts}

        return self._stage(
            "representatives", compute, after=clustering.fingerprint, count=count
        )

    def topics(self, representatives: Stage) -> Stage:
        """Label clusters with the model. The stage is saved only if at least one is labelled.

        If reuse is requested but not possible, cached answers to unchanged prompts are still used.
        """

        def compute() -> Tables:
            if self.client is None:
                logger.warning("No model client was given, so no cluster is labelled")
                return {}
            prompts = build_topic_prompts(
                representatives.tables["representative_posts"]
            )
            cache = ReplyCache(self.output, "analysis_answers")
            answers = cache.ask(prompts, self.client, anew="topics" not in self.reuse)
            # Cluster IDs are not stable across fits, so answers to other prompts do not apply.
            answers = answers.where("stale IS NOT TRUE")
            if answers.where("labelled").isEmpty():
                logger.warning(
                    "The model labelled no cluster: %s", answers.select("error").first()
                )
                return {}
            return {"model_answers": answers}

        return self._stage("topics", compute, after=representatives.fingerprint)

    @cached_property
    def _encoder(self) -> Encoder:
        return resolve_encoder(self.data, self._given_encoder)

    def _stage(
        self, name: str, compute: Callable[[], Tables], **settings: object
    ) -> Stage:
        return self.store.run(name, settings, compute, reuse=name in self.reuse)


def topic_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
    encoder: Encoder | None = None,
    client: ModelClient | None = None,
    reuse: Collection[str] = (),
) -> DataFrame:
    """Run the pipeline and return one row per embedded author. Labelling requires a ``client``."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    return TopicAnalysis(data, output, options, encoder, client, reuse).run().authors()


def topic_analysis_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run the pipeline, replaying the reply log's earliest run instead of calling the model."""
    client = build_replay_client(
        get_earliest_run(Dataset(spark, data_dir).model_replies)
    )
    return topic_analysis_run(spark, data_dir, output_dir, options, encoder, client)


def read_published_records(output: Output) -> DataFrame:
    """Union the seven published reports, with each record's ``item_id``, ``amount`` and ``theme``.

    ``report`` is the path relative to the output directory. Unpublished reports are skipped.
    """
    report_columns = {
        output.csv("top_users"): ("fid", "popularity_score", "NULL"),
        output.csv("silhouette_scores"): ("k", "silhouette_score", "NULL"),
        output.csv("user_clusters"): ("user_id", "cluster", "NULL"),
        output.csv("tsne_coordinates"): ("user_id", "cluster", "NULL"),
        output.json("representative_posts"): ("cluster", "size(posts)", "NULL"),
        output.json("cluster_topics"): ("cluster", "size(topics)", "NULL"),
        output.csv("cluster_themes"): ("cluster", "NULL", "coalesce(theme, '')"),
    }
    report_dfs = (
        report.read().selectExpr(
            f"'{report.path.removeprefix(f'{output.folder}/')}' AS report",
            f"bigint({id_expr}) AS item_id",
            f"double({amount_expr}) AS amount",
            f"string({theme_expr}) AS theme",
        )
        for report, (id_expr, amount_expr, theme_expr) in report_columns.items()
        if report.exists()
    )
    return reduce(DataFrame.union, report_dfs)


def topic_analysis_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_options: Options = Options(clusters=10),
    rerun_options: Options = Options(clusters=6, posts_per_cluster=3),
) -> DataFrame:
    """Compare two sets of options, without labelling. Ranking and embedding run only once.

    The second run overwrites the first run's output. Each author's row has both assignments.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    encoder = resolve_encoder(data)
    first_run = TopicAnalysis(data, output, first_options, encoder).run()
    rerun = TopicAnalysis(
        data, output, rerun_options, encoder, reuse=("ranking", "embedding")
    ).run()
    first_clusters = first_run.tables["user_clusters"].selectExpr(
        "user_id", "cluster AS first_cluster"
    )
    comparison = rerun.authors().join(first_clusters, "user_id", "left")
    return comparison.withColumn("reused", F.lit(",".join(rerun.reused))).select(
        "user_id",
        "cast_count",
        "reused",
        "first_cluster",
        "cluster",
        "representative_count",
    )
