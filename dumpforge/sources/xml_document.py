"""Document-mode and automatic XML reading of dump files stored as lines.

A dump file is well-formed or not as a whole, but almost all of its lines are
complete records that the line scan already validated (``xml_lines``).  A
complete element never changes the parser state around it, so each run of
record lines can stand in as one placeholder element.  Only the remaining
lines -- prolog, root tags, damaged or multi-line records -- plus one
placeholder per run are parsed, in blocks (``xml_blocks``).  They are mostly a
small fraction of the file, yet the verdict is the one a parser over the whole
file would give, and the records found there (two on a line, a record over two
lines) join the validated ones.

If a placeholder does not land directly below the root (a run inside a
comment or a nested element), all lines of the file are parsed, again in
blocks, so the result stays exact.

``mode``:
* ``lines``    -- records of the line scan only;
* ``document`` -- whole-document reading: only well-formed files, only
  children of the root named ``row_tag`` (all children when None);
* ``auto``     -- per file, document reading when it is well-formed, else the
  line scan; one file's damage never changes another file's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dumpforge.operators.ordinal import number_within
from dumpforge.session import stored
from dumpforge.sources.xml_blocks import FILE_KEY, PLACEHOLDER, parse_lines
from dumpforge.sources.xml_lines import RECORD, REJECT, classify_lines, spread


class DumpReader:
    """All reading modes over one ``dump_lines`` DataFrame, sharing one line scan.

    The lines are judged once, on first use, and written as a table in the
    session's shared folder, from which every mode, table and report is derived.
    So is the parse of the other lines.  Only the per-file verdicts --
    one row per file -- reach the driver.
    """

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        self.lines = lines.select("SourceId", "file", "line_no", "line")
        self._classified = None
        self._parts = None

    # -- building blocks -------------------------------------------------
    @property
    def classified(self) -> DataFrame:
        """SourceId, file, line_no, kind, and tag and attrs of records.

        ``text`` is the line where the parser must see it: where it is no record,
        or holds what could end a comment or another section around it.
        """
        if self._classified is None:
            judged = classify_lines(spread(self.lines))
            is_record = F.col("kind") == RECORD
            seen = ~is_record | F.col("line").rlike("-->|]]>|\\?>")
            self._classified = stored(self.spark, judged.select(
                *FILE_KEY, "line_no", "kind", F.when(is_record, F.col("tag")).alias("tag"),
                F.when(is_record, F.col("attrs")).alias("attrs"), F.when(seen, F.col("line")).alias("text")), "xml-lines")
        return self._classified

    def line_records(self) -> DataFrame:
        """Records of the line scan: SourceId, file, line_no, seq (0), tag, attrs."""
        return self._records_of(self.classified)

    @staticmethod
    def _records_of(classified: DataFrame) -> DataFrame:
        return classified.where(F.col("kind") == RECORD).select(
            *FILE_KEY, "line_no", F.lit(0).alias("seq"), "tag", "attrs")

    def _reduced_parse(self) -> DataFrame:
        other = self.classified.where(F.col("text").isNotNull()).select(
            *FILE_KEY, "line_no", "text", F.lit(False).alias("is_placeholder"))
        after_other = other.select(*FILE_KEY, (F.col("line_no") + 1).alias("line_no"))
        records = self.classified.where(F.col("text").isNull()).select(*FILE_KEY, "line_no")
        run_starts = records.join(after_other, [*FILE_KEY, "line_no"], "left_semi").unionByName(
            records.where(F.col("line_no") <= 1))
        placeholders = run_starts.select(*FILE_KEY, "line_no", F.lit(PLACEHOLDER).alias("text"),
                                         F.lit(True).alias("is_placeholder"))
        return parse_lines(other.unionByName(placeholders))

    def _full_parse(self, files: list[tuple[str, str]]) -> DataFrame:
        chosen = self.spark.createDataFrame(files, "SourceId string, file string")
        picked = self.lines.join(chosen, FILE_KEY, "left_semi")
        return parse_lines(picked.select(*FILE_KEY, "line_no", F.col("line").alias("text"),
                                           F.lit(False).alias("is_placeholder")))

    def _document_parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        if self._parts is not None:
            return self._parts
        reduced = stored(self.spark, self._reduced_parse(), "xml-parse")
        verdicts = self._verdicts(reduced)
        exotic = [(r.SourceId, r.file) for r in verdicts if r.well_formed and r.exotic]
        cols = [*FILE_KEY, "line_no", "seq", "tag", "attrs"]
        status_rows = {(r.SourceId, r.file): (r.well_formed, False) for r in verdicts}
        full = None
        if exotic:
            full = stored(self.spark, self._full_parse(exotic), "xml-full-parse")
            for r in self._verdicts(full):
                status_rows[(r.SourceId, r.file)] = (r.well_formed, True)
        plain_keys = self._keys([k for k, (ok, ex) in status_rows.items() if ok and not ex])
        found = reduced.where(F.col("kind") == "record").select(*cols).join(
            plain_keys, FILE_KEY, "left_semi")
        if full is not None:
            exotic_keys = self._keys([k for k, (ok, ex) in status_rows.items() if ok and ex])
            found = found.unionByName(full.where(F.col("kind") == "record").select(*cols).join(
                exotic_keys, FILE_KEY, "left_semi"))
        status = self.spark.createDataFrame(
            [(k[0], k[1], ok, ex) for k, (ok, ex) in status_rows.items()],
            "SourceId string, file string, well_formed boolean, exotic boolean")
        all_ok = [k for k, (ok, ex) in status_rows.items() if ok]
        doc_records = self._records_of(self.classified.where(F.col("text").isNull())).join(
            plain_keys, FILE_KEY, "left_semi").unionByName(found)
        self._parts = (status, doc_records, self._keys(all_ok))
        return self._parts

    @staticmethod
    def _verdicts(parsed: DataFrame) -> list[Row]:
        """One row per file, from those of its blocks."""
        return parsed.where(F.col("kind") == "status").groupBy(*FILE_KEY).agg(
            F.every("well_formed").alias("well_formed"), F.some("exotic").alias("exotic")).collect()

    def _keys(self, keys) -> DataFrame:
        return self.spark.createDataFrame(list(keys), "SourceId string, file string")

    def file_status(self) -> DataFrame:
        """Per file: well_formed, and exotic when the exact full parse was needed."""
        return self._document_parts()[0]

    # -- the three reading modes ------------------------------------------
    def records(self, mode: str = "auto", row_tag: str | None = None) -> DataFrame:
        """SourceId, file, rec_no, line_no, tag, attrs for every record under ``mode``."""
        recs = self.unnumbered_records(mode, row_tag)
        numbered = number_within(recs, FILE_KEY, ["line_no", "seq"], "line_no", "rec_no")
        return numbered.select(*FILE_KEY, "rec_no", "line_no", "tag", "attrs")

    def unnumbered_records(self, mode: str = "auto", row_tag: str | None = None) -> DataFrame:
        """Records under ``mode`` without their rank in the file (no extra pass needed)."""
        if mode == "lines":
            recs = self.line_records()
        elif mode == "document":
            _, recs, _ = self._document_parts()
            if row_tag is not None:
                recs = recs.where(F.col("tag") == row_tag)
        elif mode == "auto":
            _, doc_records, ok_files = self._document_parts()
            recs = doc_records.unionByName(
                self.line_records().join(ok_files, FILE_KEY, "left_anti"))
        else:
            raise ValueError(f"unknown XML reading mode: {mode!r}")
        return recs.select(*FILE_KEY, "line_no", "seq", "tag", "attrs")

    def skipped_lines(self) -> DataFrame:
        """SourceId, file and line_no of the rejected lines of files that were read line by line."""
        by_line = self.file_status().where(~F.col("well_formed")).select(*FILE_KEY)
        return self.classified.where(F.col("kind") == REJECT).join(by_line, FILE_KEY, "left_semi").select(*FILE_KEY, "line_no")

    def modes(self) -> DataFrame:
        """Per file: the mode auto reading used, its records and the lines it skipped."""
        status, _, _ = self._document_parts()
        per_file = self.classified.groupBy(*FILE_KEY).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("kind") == RECORD).alias("line_records"),
            F.count_if(F.col("kind") == "reject").alias("rejected_lines"))
        auto = self.unnumbered_records("auto").groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("records"))
        return (
            per_file.join(status, FILE_KEY, "left")
            .join(auto, FILE_KEY, "left")
            .select(*FILE_KEY,
                    F.when(F.col("well_formed"), F.lit("document")).otherwise(
                        F.lit("lines")).alias("mode"),
                    "lines",
                    F.coalesce(F.col("records"), F.lit(0)).alias("records"),
                    F.when(F.col("well_formed"), F.lit(0)).otherwise(
                        F.col("rejected_lines")).alias("skipped_lines"))
        )
