"""End-to-end jobs from readings or raw responses to promoted models.

Each stage tags its output with a digest of its inputs and parameters, and is skipped if its table already has
that tag. A changed output invalidates all downstream tags, and an interrupted job resumes where it left off.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from hazecast.domain import DEFAULT_RUN_DATE
from hazecast.models.families import TREE_FAMILIES, Effort
from hazecast.models.registry import Registry
from hazecast.models.ridge import ALPHAS
from hazecast.models.trees import DEFAULT_CONCURRENT_FITS, max_fits_for_rows
from hazecast.operators.dedup import keep_first
from hazecast.operators.examples import stored_by_feature
from hazecast.operators.promotion import stage_changes
from hazecast.operators.repair import DEFAULT_WINDOW_DAYS
from hazecast.plans.datasets import load_weighted_features
from hazecast.plans.features import write_features
from hazecast.plans.ingest import write_history, write_merged_history
from hazecast.plans.training import register_families, train_family
from hazecast.runtime import materialize, run_concurrently, create_small_df
from hazecast.sources.tables import content_digest, digest
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STANDINGS_SCHEMA = (
    "model_family string, horizon_h int, model_version int, n_train bigint, n_val bigint, n_test bigint, "
    "test_rmse double, test_mae double, test_r2 double, new_stage string"
)


class _StageTracker:
    """Determines which stages need to run and records each decision for the stages report."""

    def __init__(self, output: Warehouse):
        self._output = output
        self._record: list[dict] = []

    def due(self, stage: str, table: str, tag: str) -> bool:
        should_run = self._output.table(table).tags()[-1:] != [tag]
        log.info("Stage %s %s.", stage, "runs" if should_run else "is up to date")
        self._record.append({"stage": stage, "ran": should_run, "tag": tag})
        return should_run

    def report(self) -> None:
        stage_log = create_small_df(
            self._output.spark, self._record, "stage string, ran boolean, tag string"
        )
        self._output.report("stages").write(stage_log)


def _register_and_promote(
    output: Warehouse, family_names: Sequence[str], run_date: date, tag: str
) -> None:
    """Register each family's stored runs, promote the best model per horizon and write the standings table."""
    registry = Registry(output)
    evaluated_runs = register_families(output, family_names, run_date).filter(
        "n_test > 0"
    )
    winners = keep_first(evaluated_runs, ["horizon_h"], ["test_rmse", "model_family"])
    winners = materialize(
        winners.select("horizon_h", "model_family", "model_name", "run_id", "test_rmse")
    )
    versions = registry.versions()
    run_concurrently(
        output.spark,
        [
            lambda: output.report("winners").write(winners, order=["horizon_h"]),
            lambda: registry.apply(
                versions, stage_changes(versions, winners, promoted=winners)
            ),
        ],
    )
    model_stages = registry.versions().selectExpr(
        "run_id", "model_version", "current_stage as new_stage"
    )
    output.table("standings").overwrite(
        evaluated_runs.join(model_stages, "run_id").select(
            _empty_standings(output).columns
        ),
        tag,
    )


def _empty_standings(output: Warehouse) -> DataFrame:
    return create_small_df(output.spark, [], _STANDINGS_SCHEMA)


def _refresh_history_digest(
    output: Warehouse,
    tracker: _StageTracker,
    get_source_versions: Callable[[], list],
    store_history: Callable[[], object],
) -> str | None:
    """Rewrite the history if it is stale and return its content digest, or None if there is no history.

    Staleness is detected from file listings, so a run with no new input does not scan the readings. The digest is
    stored in the history_digest table, so files redelivered unchanged rerun this stage but no downstream stages.
    """

    def compute_tag() -> str:
        return digest(get_source_versions(), output.version("readings"))

    digest_table = output.table("history_digest")
    if tracker.due("history", "history_digest", compute_tag()):
        store_history()
        if not output.table("readings").exists():
            return None
        history_digest = content_digest(output.read("readings"))
        digest_table.overwrite(
            create_small_df(
                output.spark, [{"content": history_digest}], "content string"
            ),
            compute_tag(),
        )
    return digest_table.read().first().content


def _train(
    split_features: DataFrame,
    family_tags: Mapping[str, str],
    output: Warehouse,
    effort: Effort,
) -> None:
    """Train the families in `family_tags`. Each holds copies of the data, so they only run concurrently on small tables."""
    with stored_by_feature(split_features) as dataset:
        parallelism = max(
            1, max_fits_for_rows(dataset.count()) // DEFAULT_CONCURRENT_FITS
        )
        for family_batch in batched(family_tags, min(parallelism, len(family_tags))):
            tasks = [
                partial(train_family, dataset, name, output, effort, family_tags[name])
                for name in family_batch
            ]
            run_concurrently(output.spark, tasks)


def _run_retraining_stages(
    output: Warehouse,
    get_source_versions: Callable[[], list],
    store_history: Callable[[], object],
    family_names: Sequence[str],
    window_days: int,
    effort: Effort,
    run_date: date,
) -> DataFrame:
    spark = output.spark
    tracker = _StageTracker(output)
    history_digest = _refresh_history_digest(
        output, tracker, get_source_versions, store_history
    )
    if history_digest is None:
        return _empty_standings(output)

    features_tag = digest(history_digest, window_days)
    # The features table records the history version it was built from, so rebuild it after every history write.
    table_tag = digest(features_tag, output.version("readings"))
    if tracker.due("features", "features", table_tag):
        write_features(output, output, window_days, table_tag)

    family_configs = {
        name: (TREE_FAMILIES[name], effort) if name in TREE_FAMILIES else ALPHAS
        for name in family_names
    }
    family_tags = {
        name: digest(features_tag, config) for name, config in family_configs.items()
    }
    stale_families = [
        name
        for name in family_names
        if tracker.due(f"train {name}", f"training/{name}/runs", family_tags[name])
    ]
    if stale_families:
        _train(
            load_weighted_features(output),
            {name: family_tags[name] for name in stale_families},
            output,
            effort,
        )

    promotion_tag = digest(family_tags)
    if tracker.due("promotion", "standings", promotion_tag):
        _register_and_promote(output, family_names, run_date, promotion_tag)
    tracker.report()
    return output.table("standings").read()


def daily_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = DEFAULT_WINDOW_DAYS,
    effort: Effort = "full",
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Merge live readings into history, rebuild features, train four families at six horizons and promote the champions.

    The output registry is initialized from the input registry. Returns each new version with its test metrics and stage.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    Registry(output).start_from(data)
    return _run_retraining_stages(
        output,
        lambda: [
            data.version(name)
            for name in ("readings", "live_readings", "polled_features")
        ],
        partial(write_merged_history, data, output),
        ("ridge", "forest", "boost", "boostcat"),
        window_days,
        effort,
        run_date,
    )


def staged_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = DEFAULT_WINDOW_DAYS,
    effort: Effort = "full",
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the history and features from the raw responses, train three model families and promote the champions.

    Only stages whose inputs or parameters have changed are rerun; the stages report records which ones ran.
    Returns each model version with its test metrics and stage.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    return _run_retraining_stages(
        output,
        lambda: [data.version("backfill_responses")],
        partial(write_history, data.read("backfill_responses"), output),
        ("ridge", "forest", "boostcat"),
        window_days,
        effort,
        run_date,
    )
