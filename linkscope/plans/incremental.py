"""Resumable extraction over a segment manifest, recorded in an append-only ledger.

The run finds the segments not yet attempted in its mode, extracts them in
batches (one Spark job per batch, several segments per job), writes each
segment's output folder before its ledger rows, and appends one ledger row per
segment: ``done``, or ``failed`` with the error text when the segment has no
WAT records or its job fails on its own. Where the error names an archive, the
segments that it belongs to have failed, and the others are done again together. What all segments share is read before
the first of them, so that a missing table fails the run and retires no segment.
A stop request is honoured between batches; a restart reads the ledger and
carries on. Outputs are replaced per segment, so a segment cut off by a crash
(data written, no ledger row) is simply redone in full.
"""

from __future__ import annotations

import re
import socket
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.ledger import pending_segments
from linkscope.plans.context import Crawl
from linkscope.plans.extract import extract_anchor_segments, extract_resource_segments
from linkscope.session import matching_files, path_exists
from linkscope.sinks.text import read_by_segment
from linkscope.sources.tables import domain_suffixes
from linkscope.sources.wat import read_wat, segments_of

LEDGER_SCHEMA = (
    "segment_id string, mode string, status string, recorded_at timestamp, "
    "host_name string, run_id string, error string"
)

NO_INPUT = "no WAT records"


def _plain_path(path: str) -> str:
    """A file's path without the differences in how Spark and Hadoop write it."""
    return re.sub(r"\Afile:/+", "/", path)


@dataclass
class Extraction:
    """One resumable extraction setup.

    ``records`` is a stored table of every segment's WAT records; without it,
    each batch opens just the archives that its segments' ``wat_glob`` names.
    ``history`` is any ledger kept before this one (read only);
    ``output`` receives ``<output>/data`` (segment folders), ``<output>/pages``
    (parsed records), ``<output>/rejects`` and ``<output>/ledger``. ``stop_file``, when it exists, stops the run
    between batches; ``should_stop`` is the same check as a callback.
    ``keywords`` and ``min_links`` say what a resource page is (``link`` mode).

    Runs of several modes over the same archives can share the parsed records: give
    them the same ``pages`` folder, in place of ``<output>/pages``, and the same
    ``parsed``, a dict that is empty at first. It gets each segment parsed, with the
    error if an archive can't be read, and what it holds is not parsed again.
    """

    spark: SparkSession
    base: str
    records: DataFrame | None
    output: str
    mode: str = "anchor"
    history: DataFrame | None = None
    retry_failed: bool = False
    batch_size: int = 8
    stop_file: str | None = None
    should_stop: Callable[[list[str]], bool] | None = None
    keywords: Sequence[str] = Crawl.keywords
    min_links: int = Crawl.min_links
    pages: str | None = None
    parsed: dict[str, str | None] | None = None
    _archives: dict[str, set[str]] = field(default_factory=dict, init=False)

    @property
    def ledger_path(self) -> str:
        return f"{self.output}/ledger"

    def ledger(self) -> DataFrame:
        """History plus every row appended by earlier runs into this ledger."""
        parts = []
        if self.history is not None:
            parts.append(self.history.select("segment_id", "mode", "status", "recorded_at"))
        if path_exists(self.spark, self.ledger_path):
            parts.append(
                self.spark.read.schema(LEDGER_SCHEMA)
                .parquet(self.ledger_path)
                .select("segment_id", "mode", "status", "recorded_at")
            )
        if not parts:
            return self.spark.createDataFrame([], "segment_id string, mode string, status string, recorded_at timestamp")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _stop_requested(self, done: list[str]) -> bool:
        if self.should_stop is not None and self.should_stop(done):
            return True
        return bool(self.stop_file) and path_exists(self.spark, self.stop_file)

    @cached_property
    def _suffixes(self) -> dict[int, list[str]]:
        return domain_suffixes(self.spark, self.base)

    def _crawl(self, segment_ids: list[str]) -> Crawl:
        if self.records is None:
            records = read_wat(self.spark, sorted(set().union(*map(self._archives.get, segment_ids))))
        else:
            records = self.records.filter(F.col("segment_id").isin(segment_ids))
        crawl = Crawl(self.spark, self.base, records)
        crawl.suffixes, crawl.keywords, crawl.min_links = self._suffixes, self.keywords, self.min_links
        crawl.segments = segment_ids
        return crawl

    def _extract(self, segment_ids: list[str]) -> None:
        mine = F.col("segment_id").isin(segment_ids)
        pages = self.pages or f"{self.output}/pages"
        new = [s for s in segment_ids if s not in (self.parsed or {})]
        crawl = self._crawl(new or segment_ids)
        if new:
            crawl.keep_pages(pages)
            if self.parsed is not None:
                # Of other segments whose archives are among these, the table may now hold a part only.
                for s in segments_of(f for own in new for f in self._archives.get(own, ())):
                    self.parsed.pop(s, None)
                self.parsed.update(dict.fromkeys(new))
        else:
            crawl.use_pages(pages)
        crawl.segments = segment_ids
        crawl.classified, crawl.rejects = crawl.classified.filter(mine), crawl.rejects.filter(mine)
        data = f"{self.output}/data"
        rejects = f"{self.output}/rejects"
        if self.mode == "anchor":
            extract_anchor_segments(crawl, data, track_hosts=True, rejects=rejects)
        else:
            extract_resource_segments(crawl, data, rejects=rejects)

    def _record(self, errors: dict[str, str | None], run_id: str) -> None:
        rows = [(s, self.mode, "failed" if error else "done", run_id, error) for s, error in sorted(errors.items())]
        df = self.spark.createDataFrame(rows, "segment_id string, mode string, status string, run_id string, error string")
        df.select(
            "segment_id",
            "mode",
            "status",
            F.current_timestamp().alias("recorded_at"),
            F.lit(socket.gethostname()).alias("host_name"),
            "run_id",
            "error",
        ).write.mode("append").parquet(self.ledger_path)

    def _unreadable(self, segment_ids: list[str], error: str) -> list[str]:
        """The segments with an archive that Spark's error names as one it can't read."""
        files = {_plain_path(unquote(f)) for f in re.findall(r"while reading file (\S+?)\.?(?:\s|\Z)", error)}
        return [s for s in segment_ids if not files.isdisjoint(map(_plain_path, self._archives.get(s, ())))]

    def _run_batch(self, batch: list[str], present: set[str], run_id: str) -> None:
        errors: dict[str, str | None] = {s: NO_INPUT for s in batch if s not in present}
        errors.update({s: error for s, error in (self.parsed or {}).items() if error and s in batch and s in present})
        with_records = [s for s in batch if s not in errors]
        if with_records:
            try:
                self._extract(with_records)
                errors.update(dict.fromkeys(with_records))
            except Exception as error:
                text = str(error) or type(error).__name__
                if bad := self._unreadable(with_records, text):
                    errors.update(dict.fromkeys(bad, text))
                    if self.parsed is not None:
                        self.parsed.update(dict.fromkeys(bad, text))
                    if rest := [s for s in with_records if s not in bad]:
                        self._run_batch(rest, present, run_id)
                elif len(with_records) == 1:
                    errors[with_records[0]] = text
                else:
                    # Split the batch to isolate the segment that fails.
                    half = len(with_records) // 2
                    for part in (with_records[:half], with_records[half:]):
                        self._run_batch(part, present, run_id)
        if errors:
            self._record(errors, run_id)

    def _present(self, segments: DataFrame, ids: list[str]) -> set[str]:
        """Which segments have input: archives to open, or stored records."""
        mine = F.col("segment_id").isin(ids)
        if self.records is not None:
            return {r[0] for r in self.records.filter(mine).select("segment_id").distinct().collect()}
        self._archives = {}
        for segment, pattern in segments.filter(mine).select("segment_id", "wat_glob").distinct().collect():
            if files := matching_files(self.spark, pattern):
                self._archives.setdefault(segment, set()).update(files)
        return set(self._archives)

    def run(self, segments: DataFrame) -> DataFrame:
        """Extract the pending segments of ``segments``; return the ledger rows appended."""
        run_id = uuid.uuid4().hex
        pending = pending_segments(
            segments.select("segment_id").distinct(), self.ledger(), self.mode, self.retry_failed
        )
        # The manifest is small (one row per segment); only it reaches the driver.
        ids = sorted(r[0] for r in pending.collect())
        present = self._present(segments, ids) if ids else set()
        if present:
            self._suffixes  # a missing or unreadable table is no segment's fault
        done: list[str] = []
        for start in range(0, len(ids), self.batch_size):
            if self._stop_requested(done):
                break
            batch = ids[start : start + self.batch_size]
            self._run_batch(batch, present, run_id)
            done.extend(batch)
        return self.appended(run_id)

    def report(self) -> DataFrame:
        """Each segment of this output folder: its last status, why it failed
        (``no_files``, ``unreadable`` or ``job_failed``), and the rows written for it."""
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], "segment_id string, mode string, status string, reason string, output_rows long")
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        last = ledger.groupBy("segment_id", "mode").agg(F.max_by(F.struct("status", "error"), "recorded_at").alias("last"))
        error = F.col("last.error")
        reason = (
            F.when(error == NO_INPUT, "no_files")
            .when(error.rlike("FAILED_READ_FILE|EOFException|ZipException"), "unreadable")
            .when(error.isNotNull(), "job_failed")
        )
        outcomes = last.select("segment_id", "mode", "last.status", reason.alias("reason"))
        if not path_exists(self.spark, f"{self.output}/data"):
            return outcomes.withColumn("output_rows", F.lit(0).cast("long"))
        written = read_by_segment(self.spark, f"{self.output}/data").groupBy("segment_id").agg(F.count("*").alias("output_rows"))
        return outcomes.join(written, "segment_id", "left").fillna(0, ["output_rows"])

    def appended(self, run_id: str) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], "segment_id string, mode string, status string")
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(self.ledger_path)
            .filter(F.col("run_id") == F.lit(run_id))
            .select("segment_id", "mode", "status")
        )
