"""The finished steps of a run, so that a later try goes on after them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from ..sinks.files import read_log, run_id

_SCHEMA = "result string"


class Journal:
    """Results of steps, kept under ``folder``.

    ``rules`` is what the run's results follow from, besides its inputs.  A try with other
    rules is refused, since its results would not fit those of the steps that are done.
    Only a digest of it is kept.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: str):
        self._spark, self._folder = spark, folder
        digest = hashlib.sha256(rules.encode()).hexdigest()
        if self.step("rules", lambda: {"digest": digest})["digest"] != digest:
            raise ValueError("this run was started with other options; give it another name")

    def step(self, name: str, work: Callable[[], dict]) -> dict:
        """The result of ``work``, which is not done again once it was finished.

        A result is a small dict.  Work that writes must use a new folder each time (see
        :meth:`new_folder`) and return it, as an earlier try may have left part of one.
        """
        entry = f"{self._folder}/{name}"
        done = read_log(self._spark, f"{entry}/*", _SCHEMA).first()
        if done is None:
            result = json.dumps(work())
            self._spark.createDataFrame([(result,)], _SCHEMA).coalesce(1).write.parquet(f"{entry}/{run_id()}")
            return json.loads(result)
        return json.loads(done["result"])

    @staticmethod
    def new_folder(base: str) -> str:
        return f"{base}/{run_id()}"
