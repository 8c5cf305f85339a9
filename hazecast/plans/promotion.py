"""Jobs that select champion models from the training metric reports and promote them to production."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    explode_outer,
    lit,
)

from hazecast.domain import CANDIDATE_FAMILIES
from hazecast.errors import MissingInputError
from hazecast.functions.names import string_array_literal
from hazecast.models.registry import Registry
from hazecast.operators.promotion import (
    select_champions,
    select_serving_versions,
    stage_changes,
    select_versions_to_promote,
)
from hazecast.runtime import run_concurrently, create_small_df
from hazecast.sources.metric_reports import parse_metric_files
from hazecast.sources.tables import content_digest, digest
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _validate_reports(metric_files: DataFrame) -> None:
    """Warn about model families with no report on a run date. Raise MissingInputError if there are no reports."""
    missing_families = array_except(
        string_array_literal(CANDIDATE_FAMILIES), collect_set("model_family")
    )
    missing_by_date = metric_files.groupBy("run_date").agg(
        missing_families.alias("absent")
    )
    missing_by_family = missing_by_date.select(
        "run_date", explode_outer("absent").alias("family")
    ).groupBy("family")
    summary_rows = missing_by_family.agg(F.count("*"), F.max("run_date")).collect()
    if not summary_rows:
        raise MissingInputError("There is no metric report; train a model first.")
    for family, count, latest_date in summary_rows:
        if family:
            log.warning(
                "The family %s has no report on %d run dates, most recently on %s.",
                family,
                count,
                latest_date,
            )


def union_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV metric reports, whose schemas differ by model family, into one typed table."""
    metric_files = Warehouse(spark, data_dir).read("metric_files")
    _validate_reports(metric_files)
    return parse_metric_files(metric_files)


def champion_per_horizon(
    spark: SparkSession, data_dir: str, *, criterion: str = "test_rmse"
) -> DataFrame:
    """Select the best model for each run date and horizon."""
    return select_champions(
        parse_metric_files(Warehouse(spark, data_dir).read("metric_files")), criterion
    )


class ChampionSelection:
    """The champions of the latest run date (`winners`) and the registry versions to promote for them (`promoted`).

    Repeating a promotion would otherwise select older versions. To keep it idempotent, versions that
    `audit_warehouse` records as not promoted for the same champions stay excluded, so only a version registered since
    then can replace a promoted one.
    """

    def __init__(
        self, data: Warehouse, audit_warehouse: Warehouse, criterion: str = "test_rmse"
    ):
        metric_files, self.versions = data.read("metric_files"), data.read(
            "model_versions"
        )
        metric_files = metric_files.filter(
            col("run_date") == lit(metric_files.agg(F.max("run_date")).first()[0])
        )
        champions = select_champions(parse_metric_files(metric_files), criterion)
        _, champion_rows, runs_digest = run_concurrently(
            data.spark,
            [
                lambda: _validate_reports(metric_files),
                champions.collect,
                lambda: content_digest(self.versions.select("run_id")),
            ],
        )
        self.winners = create_small_df(
            data.spark,
            (row.asDict() for row in champion_rows),
            champions.schema.toDDL(),
        )
        champions_digest = digest(sorted(map(tuple, champion_rows)))
        self.tag = f"{champions_digest}-{runs_digest}"

        eligible_versions = self.versions
        changes_table = audit_warehouse.table("stage_changes")
        if changes_table.exists() and changes_table.tags()[-1].startswith(
            champions_digest
        ):
            eligible_versions = eligible_versions.join(
                changes_table.read().filter("new_stage != 'Production'"),
                "run_id",
                "left_anti",
            )
        self.promoted = select_versions_to_promote(eligible_versions, self.winners)


def promote_champions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    criterion: str = "test_rmse",
) -> DataFrame:
    """Promote the latest run date's champions and archive the versions they replace. Returns the old and new stages.

    Writes the winners report and the stage_changes and model_versions tables. Both tables are tagged with a digest of
    the champions and the registry's run IDs, so a rerun skips completed writes unless a new version has been registered.
    """
    output = Warehouse(spark, output_dir)
    selection = ChampionSelection(Warehouse(spark, data_dir), output, criterion)
    winners = selection.winners
    versions = selection.versions
    tag = selection.tag

    def write_winners_report() -> None:
        output.report("winners").write(winners, order=["horizon_h"])
        for winner in winners.join(versions, "model_name", "left_anti").collect():
            log.warning(
                "%s wins at %d hours but has no version to promote.",
                winner.model_name,
                winner.horizon_h,
            )

    def apply_stage_changes() -> DataFrame:
        changes_table = output.table("stage_changes")
        if changes_table.tags()[-1:] != [tag]:
            changes_table.overwrite(
                stage_changes(versions, winners, selection.promoted), tag
            )
        if tag not in output.table("model_versions").tags():
            Registry(output).apply(versions, changes_table.read(), tag)
        return changes_table.read()

    _, changes = run_concurrently(spark, [write_winners_report, apply_stage_changes])
    return changes.selectExpr(
        "run_id",
        "model_name",
        "model_version",
        "current_stage as old_stage",
        "new_stage",
    )


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model version to serve at each horizon, with the feature count of its artifact."""
    data = Warehouse(spark, data_dir)
    feature_counts = data.read_or_empty("model_artifacts").select(
        "run_id", array_size("features").alias("n_features")
    )
    serving_versions = select_serving_versions(data.read("model_versions"))
    return serving_versions.join(feature_counts, "run_id", "left").select(
        *serving_versions.columns, "n_features"
    )
