"""Moving matched files into managed storage, on executors."""

from __future__ import annotations

import filecmp
import os
import shutil
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFER_SCHEMA = "source_path string, destination string, mode string, outcome string, error string"
MODES = ("copy", "link")


def _transfer(batches, mode: str, commit: bool):
    for pdf in batches:
        out = []
        for src, dst in zip(pdf["source_path"], pdf["destination"]):
            if not commit:
                out.append((src, dst, mode, "planned", None))
                continue
            try:
                if os.path.lexists(dst):
                    same = (mode == "link" and os.path.islink(dst) and os.readlink(dst) == src) or (
                        mode == "copy" and os.path.isfile(src) and os.path.isfile(dst) and filecmp.cmp(src, dst, shallow=False))
                    out.append((src, dst, mode, "exists" if same else "conflict", None))
                    continue
                if not os.path.exists(src):
                    out.append((src, dst, mode, "missing_source", None))
                    continue
                os.makedirs(os.path.dirname(dst), exist_ok=True)
                if mode == "link":
                    os.symlink(src, dst)
                    out.append((src, dst, mode, "linked", None))
                else:
                    tmp = f"{dst}.part-{uuid.uuid4().hex}"
                    try:
                        shutil.copyfile(src, tmp)
                        os.replace(tmp, dst)
                    finally:
                        if os.path.exists(tmp):
                            os.remove(tmp)
                    out.append((src, dst, mode, "copied", None))
            except OSError as exc:
                out.append((src, dst, mode, "failed", f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["source_path", "destination", "mode", "outcome", "error"])


def transfer_files(rows: DataFrame, mode: str = "copy", commit: bool = False, tasks: int | None = None) -> DataFrame:
    """Copy or link each (source_path, destination) into managed storage,
    only when committing; one outcome row per file. A copy goes to a
    temporary name and is renamed, so a retried task never leaves half a
    file; an existing destination with the same
    content is reported, not redone. Sources
    are never removed (a move is a copy plus a clean-up the owner decides)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    tasks = tasks or rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.select("source_path", "destination").repartition(tasks, F.col("destination"))
    return spread.mapInPandas(lambda b: _transfer(b, mode, commit), TRANSFER_SCHEMA)
