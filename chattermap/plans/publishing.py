"""Publish a completed analysis as a consistent set of reports from a single run."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.centers import cluster_sizes
from chattermap.operators.embeddings import embedding_totals
from chattermap.operators.labelling import theme_summary, topic_records
from chattermap.operators.ranking import top_user_summary
from chattermap.operators.representatives import post_lists
from chattermap.sources.reports import ReportContent, publish
from chattermap.sources.stages import Stage, StageStore, Tables
from chattermap.sources.tables import Output
from chattermap.sources.workspace import run_concurrently


def _identity(table: DataFrame) -> DataFrame:
    return table


# Report name -> (output format, source table, transform).
REPORTS = {
    "top_users": (Output.csv, "top_users", _identity),
    "top_user_summary": (Output.csv, "top_users", top_user_summary),
    "embedding_totals": (Output.csv, "user_embeddings", embedding_totals),
    "silhouette_scores": (Output.csv, "silhouette_scores", _identity),
    "user_clusters": (Output.csv, "user_clusters", _identity),
    "cluster_sizes": (Output.csv, "user_clusters", cluster_sizes),
    "tsne_coordinates": (Output.csv, "map_coordinates", _identity),
    "representative_posts": (Output.json, "post_lists", _identity),
    "cluster_topics": (Output.json, "model_answers", topic_records),
    "cluster_themes": (Output.csv, "model_answers", theme_summary),
    "run": (Output.json, "stage_versions", _identity),
}
# Keyed table name -> the stage that produces it.
KEYED_TABLES = {"user_embeddings": "embedding", "cluster_centers": "clustering"}


class PublishedRun:
    """The latest completed run in an output directory.

    The ``run.json`` manifest records each stage's version. It is committed together with the other
    reports, so a later run that fails after saving newer stages does not affect the published run.
    """

    def __init__(self, output: Output):
        self._output = output
        self._reports = {
            name: factory(output, name) for name, (factory, _, _) in REPORTS.items()
        }

    def stages(self, *names: str) -> dict[str, Stage]:
        """Load the named stages that this run saved. Returns an empty dict if no run completed."""
        manifest = self._reports["run"]
        versions = manifest.read().first().asDict() if manifest.exists() else {}
        store = StageStore(self._output.spark, f"{self._output.folder}/stages")
        return {
            name: store.load(name, versions[name]) for name in names if name in versions
        }

    def recover(self) -> None:
        """Restore the reports to their paths if a later run crashed while replacing them."""
        for report in self._reports.values():
            report.recover()

    def replace(self, stages: Mapping[str, Stage], tables: Tables) -> None:
        """Publish a completed run and remove reports whose source table it did not produce.

        Outputs already built from the same stages are skipped. Keyed tables are written after the
        reports are committed; if that step is interrupted, the next run completes it.
        """
        spark = self._output.spark
        saved = [stage for stage in stages.values() if stage.token]
        origin = " ".join(stage.token for stage in saved)
        version_columns = (F.lit(stage.version).alias(stage.name) for stage in saved)
        tables = {
            **tables,
            "post_lists": post_lists(
                tables["representative_posts"], tables["cluster_centers"]
            ),
            "stage_versions": spark.range(1, numPartitions=1).select(*version_columns),
        }
        report_updates = {
            self._reports[name]: (
                ReportContent(transform(tables[table]), origin)
                if table in tables
                else None
            )
            for name, (_, table, transform) in REPORTS.items()
            if self._reports[name].origin() != origin
        }
        if report_updates:
            publish(report_updates)

        def write_if_stale(name: str, stage: Stage) -> None:
            if self._output.table(name).origin() != stage.token:
                self._output.table(name).replace(tables[name], origin=stage.token)

        run_concurrently(
            spark,
            (
                partial(write_if_stale, t, stages[name])
                for t, name in KEYED_TABLES.items()
            ),
        )
