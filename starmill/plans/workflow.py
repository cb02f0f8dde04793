"""Orchestration of the Bronze, Silver and Gold stages under one storage root."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.marts import MARTS, PRODUCTS
from starmill.plans.gold import build_gold
from starmill.plans.silver import build_silver
from starmill.quality.volumes import layer_volumes
from starmill.serving.products import top_rejected_products
from starmill.sources import filesystem
from starmill.sources.bronze import land_raw, list_landed_loads
from starmill.sources.gold import mart_path, read_mart

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")

# Stored inside the table directory so that it is deleted as soon as any overwrite begins.
_SOURCE_LOADS_MARKER = "_BUILT_FROM_LOADS"


@dataclass(frozen=True)
class LayerPaths:
    """Paths of the Bronze, Silver and Gold layers under a storage root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def rebuild(
    spark: SparkSession, bronze_path: str, root: str, **options: str
) -> DataFrame:
    """Rebuild Silver and all marts from Bronze to recover from data loss, and return the stored tables' volumes.

    ``options`` are passed to the Silver job.
    """
    paths = LayerPaths(root)
    silver_df = build_silver(spark, bronze_path, paths.silver, **options)
    return layer_volumes(silver_df, build_gold(spark, paths.silver, paths.gold).marts)


def run_stages(
    spark: SparkSession,
    source: str,
    root: str,
    load_id: int | None = None,
    until: str = STAGES[-1],
) -> list[str]:
    """Ingest ``source``, then build Silver and Gold, stopping after stage ``until``. Returns the stages that ran.

    A failure aborts the run. A rerun skips loads that were already ingested and stages whose tables were
    fully built from exactly the loads currently in Bronze.
    """
    if until not in STAGES:
        raise ValueError(f"the stages are {', '.join(STAGES)}")
    paths = LayerPaths(root)
    stage_jobs = {
        "silver": (
            lambda: build_silver(spark, paths.bronze, paths.silver),
            [paths.silver],
        ),
        "gold": (
            lambda: build_gold(spark, paths.silver, paths.gold),
            [mart_path(paths.gold, m) for m in MARTS],
        ),
    }
    executed_stages = (
        ["bronze"]
        if land_raw(spark, source, paths.bronze, load_id, skip_landed=True)
        else []
    )
    loads_json = json.dumps(list_landed_loads(spark, paths.bronze))
    for stage in STAGES[1 : STAGES.index(until) + 1]:
        build, table_paths = stage_jobs[stage]
        markers = [f"{table_path}/{_SOURCE_LOADS_MARKER}" for table_path in table_paths]
        if not executed_stages and all(
            filesystem.read_marker(spark, marker) == loads_json for marker in markers
        ):
            log.info("%s is up to date", stage)
            continue
        build()
        for marker in markers:
            filesystem.write_marker(spark, marker, loads_json)
        executed_stages.append(stage)
    return executed_stages


def run_to_ranking(
    spark: SparkSession, source: str, root: str, load_id: int | None = None
) -> DataFrame:
    """Run or resume all stages, and rank the most rejected products from the stored product mart."""
    run_stages(spark, source, root, load_id)
    return top_rejected_products(read_mart(spark, LayerPaths(root).gold, PRODUCTS))
