"""Tables stored in parts, of which a write replaces some, all at once.

A write puts its rows into a new run folder, split by a group and a key:
`run=<version>/<group>=.../<key>=...`. It takes effect with a commit: one small file
that lists where each part of the table now lies. Readers take the newest commit and
open the folders that it names and no others, however many runs there have been. A
write that stops before its commit changes nothing, and one that stops while
committing leaves the earlier list in place.

A table has one list, or one for each scope, such as a day. Two writers may work at
the same time; if both commit within the same instant, one of them is lost.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Commit(NamedTuple):
    parts: dict[str, str]  #: folder name of each part, and the folder that it lies in
    sizes: dict[str, int]  #: how many parts each of those folders holds
    facts: dict[str, Any]  #: what else the writer noted


def version() -> str:
    """A name that sorts after those made earlier."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder, without hidden ones, in order; none if it is missing."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []
    return sorted(n for n in found if n[0] not in "._")


def write_parts(rows: DataFrame, path: str, group: str, key: str) -> dict[str, dict[str, str]]:
    """Store rows in a new run folder. Returns, by group folder, the parts written, ready to be committed."""
    run = f"run={version()}"
    rows.hint("rebalance", group, key).write.partitionBy(group, key).parquet(f"{path}/{run}")
    found = (n for n in _names(rows.sparkSession, f"{path}/{run}") if "=" in n)
    return {g: {k: f"{run}/{g}" for k in _names(rows.sparkSession, f"{path}/{run}/{g}")} for g in found}


def current(spark: SparkSession, path: str, scope: str = "all") -> Commit | None:
    """The newest commit of a scope, or None."""
    done = _names(spark, f"{path}/_commits/{scope}")
    if not done:
        return None
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{scope}/{done[-1]}")
    stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(at)
    try:
        return Commit(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def commit(spark: SparkSession, path: str, parts: dict[str, str], scope: str = "all", **facts: Any) -> None:
    """Let parts take the place of those with the same names; other parts and facts stay."""
    before = current(spark, path, scope) or Commit({}, {}, {})
    merged = before.parts | parts
    sizes = before.sizes | {place: sum(p == place for p in parts.values()) for place in set(parts.values())}
    after = Commit(merged, {p: n for p, n in sizes.items() if p in set(merged.values())}, before.facts | facts)
    jvm = spark.sparkContext._jvm
    name = f"{version()}.json"
    draft, final = (jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{scope}/{n}") for n in (f"_{name}", name))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft)
    stream.write(json.dumps(after._asdict()).encode())
    stream.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not commit {final}")


def scopes(spark: SparkSession, path: str) -> list[str]:
    """All scopes that have a list of their own."""
    return _names(spark, f"{path}/_commits")


def read_parts(spark: SparkSession, path: str, schema: StructType | str, commits: list[Commit | None], names: set[str] | None = None) -> DataFrame:
    """Rows of all parts, or of those named, that commits list. `schema` includes group and key where they are wanted."""
    found = []
    for listed in commits:
        by_place: dict[str, list[str]] = defaultdict(list)
        for name, place in listed.parts.items() if listed else ():
            if names is None or name in names:
                by_place[place].append(name)
        for place, mine in by_place.items():
            # A folder that is current as a whole is one path rather than many.
            found += [f"{path}/{place}"] if len(mine) == listed.sizes[place] else [f"{path}/{place}/{n}" for n in mine]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).option("pathGlobFilter", "*.parquet").parquet(*found)
