"""Finished stages: intermediate tables that later jobs of a session read instead of redoing them.

A stage is written to a new folder below the shared checkpoint folder and read back, which
cuts its lineage: a lost executor reads files again instead of repeating the work. The next
job that asks for the same stage (an equal logical plan, over files of the same names, sizes
and times) reads those files too. A changed, added or removed input file makes a new stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirloom.session import checkpoint_dir


@dataclass
class Stage:
    name: str
    plan: DataFrame
    files: str | None  # state of the input files
    settings: tuple
    path: str
    table: str | None  # catalog name, if the stage is bucketed


# Finished stages by Spark application; they end with its checkpoint folder.
_FINISHED: dict[str, list[Stage]] = {}


def input_state(df: DataFrame) -> str | None:
    """Sum over path, size and time of the files that ``df`` reads; None if they can't be listed.

    Stages themselves are left out: their files never change.
    """
    spark = df.sparkSession
    own = f"/{checkpoint_dir(spark).rstrip('/').rsplit('/', 1)[-1]}/"
    files = [unquote(file) for file in df.inputFiles() if own not in file]
    if not files:
        return ""
    try:
        listed = spark.read.format("binaryFile").load(files)
        return str(listed.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())
    except AnalysisException:
        return None


def read_stage(spark: SparkSession, stage: Stage) -> DataFrame:
    files = spark.read.schema(stage.plan.schema).parquet(stage.path)  # fails if the folder is gone
    return spark.table(stage.table) if stage.table else files


def finished(df: DataFrame, name: str, write: Callable[[str], str | None], settings: tuple = ()) -> DataFrame:
    """The stage ``name`` made from ``df``, found or written.

    ``write`` fills a new folder from ``df`` and may return the catalog name of the table there.
    ``settings`` are values besides the plan that shape what it writes.
    """
    spark = df.sparkSession
    stages = _FINISHED.setdefault(spark.sparkContext.applicationId, [])
    files = input_state(df)
    alike = [s for s in stages if (s.name, s.settings, s.files) == (name, settings, files)] if files is not None else []
    for stage in filter(lambda stage: stage.plan.sameSemantics(df), alike):
        try:
            return read_stage(spark, stage)
        except AnalysisException:
            stages.remove(stage)
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    stages.append(Stage(name, df, files, settings, path, write(path)))
    return read_stage(spark, stages[-1])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a finished stage."""
    return finished(df, name, lambda path: df.write.option("compression", "zstd").parquet(path))


def release(spark: SparkSession, name: str | None = None) -> list[str]:
    """Forget the finished stages (those called ``name``, if given); returns their catalog names.

    Their tables leave the catalog, but the files stay in the checkpoint folder. DataFrames
    that read from such tables must not be used afterwards.
    """
    stages = _FINISHED.get(spark.sparkContext.applicationId, [])
    gone = [stage for stage in stages if name in (None, stage.name)]
    stages[:] = [stage for stage in stages if stage not in gone]
    tables = [stage.table for stage in gone if stage.table]
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return tables
