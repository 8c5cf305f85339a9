"""Model registry: versions, stages, model artifacts and training run metadata."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate
from operator import itemgetter
from typing import TypeVar

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline

from hazecast.domain import CANDIDATE_FAMILIES, SEQUENCE_MODEL
from hazecast.errors import ModelTooLargeError
from hazecast.feature_sets import HOURLY
from hazecast.models.network import SequenceNetwork
from hazecast.models.sequence import SequenceModel, WindowModel
from hazecast.models.shards import ShardedEnsemble
from hazecast.models.stored import StoredModel, TabularModel, get_node_limit
from hazecast.operators.dedup import keep_last
from hazecast.operators.promotion import select_serving_versions
from hazecast.runtime import run_concurrently
from hazecast.sources.metric_reports import archive_metric_reports
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARTIFACT_COLUMNS = ("intercept", "features", "terms", "nodes", "fills")

_Model = TypeVar("_Model", TabularModel, WindowModel)


@dataclass(frozen=True)
class RegisteredModel:
    """A registry version and its loaded `model`, which is None if the artifact is missing or unusable."""

    horizon_h: int | None = None
    model_family: str | None = None
    model_name: str | None = None
    model_version: int | None = None
    run_id: str | None = None
    test_rmse: float | None = None
    test_r2: float | None = None
    model: TabularModel | WindowModel | None = None


class Registry:
    """Reads and writes the model registry tables in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def versions(self) -> DataFrame:
        return self._warehouse.read("model_versions")

    def artifacts(self) -> DataFrame:
        return self._warehouse.read_or_empty("model_artifacts")

    def runs(self) -> DataFrame:
        """Return the parameters and metrics of every run registered in this warehouse."""
        return self._warehouse.table("model_runs").read()

    def nodes(self) -> DataFrame:
        """Return all tree nodes with their `run_id`, whether embedded in an artifact or stored in model_nodes."""
        embedded_nodes = self.artifacts().select("run_id", inline("nodes"))
        return embedded_nodes.unionByName(self._warehouse.read_or_empty("model_nodes"))

    def served(self) -> list[RegisteredModel]:
        """Load the production model for each horizon that has one, sorted by horizon."""
        return sorted(
            self.load(select_serving_versions(self.versions()), HOURLY.features),
            key=lambda entry: entry.horizon_h,
        )

    def latest(
        self,
        model_names: Sequence[str],
        features: Sequence[str] = HOURLY.features,
        stage: str | None = None,
    ) -> list[RegisteredModel]:
        """Load each model's latest version, optionally within `stage`, if its artifact is usable with `features`."""
        versions = self.versions().filter(col("model_name").isin(*model_names))
        if stage:
            versions = versions.filter(col("current_stage") == stage)
        latest_versions = keep_last(
            versions, ["model_name"], ["model_version", "creation_timestamp", "run_id"]
        )
        loaded = self.load(
            latest_versions.drop("current_stage", "creation_timestamp"), features
        )
        by_name = {entry.model_name: entry for entry in loaded}
        for name in sorted(set(model_names) - set(by_name)):
            log.warning("The registry has no version of %s to use.", name)
        return [
            by_name[name]
            for name in model_names
            if name in by_name and by_name[name].model
        ]

    def start_from(self, source: Warehouse) -> None:
        """Seed this registry with the tables of `source`, skipping any that have already been written here."""
        artifact_tables = (
            "model_artifacts",
            "model_nodes",
            SequenceModel.TABLE,
            SequenceNetwork.TABLE,
        )
        for name in ("metric_files", *artifact_tables, "model_versions"):
            table = self._warehouse.table(name)
            if source.has(name) and not table.exists():
                table.overwrite(source.read(name), sources=source.delivery(name))

    def register(
        self,
        runs: DataFrame,
        run_date: date,
        nodes: DataFrame | None = None,
        report_families: Sequence[str] = (),
    ) -> None:
        """Register each run as the next version of its `model_name`, in stage 'None'. Idempotent per `run_id`.

        `runs` needs `run_id`, `model_name`, `test_rmse` and `test_r2`, plus the artifact columns if there is a model
        to store, with its trees in `nodes`. All non-artifact columns are upserted into model_runs. The metric
        reports of any promotion candidates in `report_families` are archived for the promotion on `run_date`.

        Versions are written last so that none is visible before its artifact. Their creation timestamp is based on
        `run_date` and is always later than that of any existing version.
        """
        warehouse = self._warehouse
        self.start_from(warehouse)
        writes = [
            lambda: warehouse.table("model_runs").upsert(
                runs.drop(*ARTIFACT_COLUMNS), ["run_id"]
            )
        ]
        if "nodes" in runs.columns:
            artifacts = runs.select("run_id", *ARTIFACT_COLUMNS)
            writes.append(
                lambda: warehouse.table("model_artifacts").upsert(artifacts, ["run_id"])
            )
        if nodes is not None:
            writes.append(
                lambda: warehouse.table("model_nodes").replace(
                    runs.select("run_id"), nodes
                )
            )
        if candidate_families := [
            family for family in report_families if family in CANDIDATE_FAMILIES
        ]:
            writes.append(
                lambda: archive_metric_reports(warehouse, candidate_families, run_date)
            )
        run_concurrently(warehouse.spark, writes)

        versions = self._warehouse.read_or_empty("model_versions")
        max_versions = versions.groupBy("model_name").agg(
            F.max("model_version").alias("highest")
        )
        last_created = versions.agg(F.max("creation_timestamp")).first()[0] or 0
        new_versions = (
            runs.join(versions, "run_id", "left_anti")
            .join(max_versions, "model_name", "left")
            .selectExpr(
                "run_id",
                "model_name",
                "coalesce(highest, 0) + row_number() over (partition by model_name order by run_id) as model_version",
                "'None' as current_stage",
                f"greatest(unix_date(date'{run_date}') * 86400000L, {last_created + 1}L) as creation_timestamp",
                "test_rmse",
                "test_r2",
            )
        )
        self._warehouse.table("model_versions").overwrite(
            versions.unionByName(new_versions)
        )

    def apply(self, versions: DataFrame, changes: DataFrame, tag: str = "run") -> None:
        """Apply the stage `changes` to `versions` in one atomic write, so readers never see a partial update."""
        joined = versions.join(changes.select("run_id", "new_stage"), "run_id", "left")
        updated = joined.withColumn(
            "current_stage", coalesce("new_stage", "current_stage")
        ).drop("new_stage")
        self._warehouse.table("model_versions").overwrite(updated, tag)

    def release(self, runs: DataFrame) -> None:
        """Promote registered `runs` to Production unconditionally, archiving same-name Production versions only."""
        versions = self.versions()
        same_name_versions = versions.join(
            runs.selectExpr("model_name", "run_id as released"), "model_name"
        )
        stage_expr = "case when run_id = released then 'Production' when current_stage = 'Production' then 'Archived' end"
        self.apply(
            versions, same_name_versions.withColumn("new_stage", expr(stage_expr))
        )

    def load(
        self, selected_versions: DataFrame, features: Sequence[str] = HOURLY.features
    ) -> list[RegisteredModel]:
        """Load the models for a small set of versions. Missing or unusable models are logged and set to None."""
        versions = selected_versions.toArrow().to_pylist()
        sequence_run_ids = [
            version["run_id"]
            for version in versions
            if version["model_name"] == SEQUENCE_MODEL
        ]
        builders = self._tabular_builders([version["run_id"] for version in versions])
        for model_cls in (SequenceModel, SequenceNetwork) if sequence_run_ids else ():
            artifacts = self._warehouse.read_or_empty(model_cls.TABLE).filter(
                col("run_id").isin(sequence_run_ids)
            )
            for artifact in artifacts.toArrow().to_pylist():
                builders[artifact["run_id"]] = partial(
                    model_cls.from_artifact, artifact
                )
        return [
            RegisteredModel(
                **version,
                model=_build_model(version, builders.get(version["run_id"]), features),
            )
            for version in versions
        ]

    def _tabular_builders(
        self, run_ids: Sequence[str]
    ) -> dict[str, Callable[[], TabularModel]]:
        """Return a model builder for each run that has an artifact, keyed by run ID.

        Nodes are counted before they are collected. Models are loaded smallest first while their combined node
        count fits the node limit; the rest are sharded.
        """
        spark = self._warehouse.spark
        run_filter = col("run_id").isin(run_ids)
        artifacts = self.artifacts().filter(run_filter).drop("nodes")
        nodes = self.nodes().filter(run_filter)
        artifact_rows, node_counts = run_concurrently(
            spark, [artifacts.toArrow, nodes.groupBy("run_id").count().collect]
        )
        node_counts.sort(key=itemgetter("count", "run_id"))
        running_totals = accumulate(count for _, count in node_counts)
        sharded_run_ids = [
            run_id
            for (run_id, _), total in zip(node_counts, running_totals)
            if total > get_node_limit(spark)
        ]
        collected_nodes = nodes.filter(~col("run_id").isin(sharded_run_ids)).toArrow()

        def build(artifact: dict) -> TabularModel:
            if artifact["run_id"] in sharded_run_ids:
                return ShardedEnsemble(
                    artifact, nodes.filter(col("run_id") == artifact["run_id"])
                )
            return StoredModel.from_artifact(
                artifact,
                collected_nodes.filter(pc.field("run_id") == artifact["run_id"]),
            )

        return {
            artifact["run_id"]: partial(build, artifact)
            for artifact in artifact_rows.to_pylist()
        }


def _build_model(
    version: dict, builder: Callable[[], _Model] | None, features: Sequence[str]
) -> _Model | None:
    label = f"{version['model_name']} version {version['model_version']}"
    if builder is None:
        log.warning("%s has no stored model.", label)
        return None
    try:
        model = builder()
    except ModelTooLargeError as exc:
        log.error("%s is not loaded. %s", label, exc)
        return None
    except (KeyError, TypeError, ValueError, ArithmeticError):
        log.exception("The stored model of %s is broken.", label)
        return None
    if missing_features := set(model.features) - set(features):
        log.warning(
            "%s needs features that are not computed: %s.",
            label,
            sorted(missing_features),
        )
        return None
    return model
