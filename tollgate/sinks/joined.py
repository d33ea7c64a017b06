"""One file out of many, without one task that handles all of its rows.

The part files of a folder are written by many tasks. Their places in the one
file follow from their sizes, so tasks can copy them there side by side.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

#: Bytes that one task copies. Borders between tasks are multiples of it, so no two write to one disk block.
SLICE = 2**26
#: Bytes copied at once.
CHUNK = 2**20


def can_join(spark: SparkSession, spec, path: str) -> bool:
    """Whether the part files that ``spec`` gives can be put together in the new folder ``path``.

    This takes a mounted file system, where files can be written from any place on,
    and a format whose files can follow one another: JSON Lines, plain or as gzip."""
    options = {k.lower(): str(v).lower() for k, v in spec.options.items()}
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    plain = options.get("compression", "none") in ("none", "uncompressed", "gzip") and "encoding" not in options
    return spec.fmt == "JSON" and plain and fs.getUri().getScheme() == "file" and not fs.exists(target)


def _slices(spark: SparkSession, size: int) -> DataFrame:
    count = -(-size // SLICE)
    return spark.range(0, count, 1, max(1, count))


def join_files(spark: SparkSession, folder: str) -> None:
    """Put the part files in ``folder``, all just written, into one, which takes the first one's name."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = new_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f for f in fs.listStatus(new_path(folder)) if f.getPath().getName().startswith("part-")]
    if len(found) < 2:
        return
    found.sort(key=lambda f: f.getPath().getName())
    names = [unquote(urlsplit(f.getPath().toUri().toString()).path) for f in found]
    ends = list(accumulate(f.getLen() for f in found))
    # Readers skip names that begin with an underscore.
    whole = new_path(folder, "_joined")
    target = unquote(urlsplit(fs.makeQualified(whole).toUri().toString()).path)
    open(target, "xb").close()

    def copy(rows: Iterable[Row]) -> None:
        for row in rows:
            at, stop = row.id * SLICE, min((row.id + 1) * SLICE, ends[-1])
            with open(target, "r+b") as out:
                out.seek(at)
                for name, begin, end in zip(names, [0, *ends], ends, strict=False):
                    if begin >= stop or end <= at:
                        continue
                    with open(name, "rb") as part:
                        part.seek(at - begin)
                        while at < min(end, stop):
                            at += out.write(part.read(min(CHUNK, min(end, stop) - at)))

    _slices(spark, ends[-1]).foreachPartition(copy)
    if fs.getFileStatus(whole).getLen() != ends[-1]:
        raise OSError(f"The files in {folder} are complete, but could not be put into one")
    for f in found:
        fs.delete(f.getPath(), False)
    if not fs.rename(whole, found[0].getPath()):
        raise OSError(f"Could not rename {target}, which holds the complete output")
