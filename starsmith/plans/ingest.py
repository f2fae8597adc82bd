"""Landing raw inputs as bronze: uploaded CSV lines and saved API responses.

Each job parses with a declared schema, sets unloadable input aside with a
reason, and writes the loadable rows as Parquet.  The query functions land
into a fresh folder below the checkpoint root and return what was written,
read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.schemas import SALE_COLUMNS
from starsmith.session import scratch_path
from starsmith.sources import api_json, csv_lines
from starsmith.sources.store import PartitionedVersionedStore
from starsmith.sources.tables import read_table


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- CSV lines ---------------------------------------------------------------------------

def land_csv_lines(lines: DataFrame, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Parse uploaded CSV lines, write valid rows and quarantined lines; return the rows."""
    classified = csv_lines.classify_lines(lines)
    csv_lines.quarantined(classified).write.mode("errorifexists").parquet(quarantine_path)
    return land(csv_lines.valid_rows(classified), bronze_path)


def ingest_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale rows of every valid uploaded CSV line, landed as Parquet."""
    lines = read_table(spark, root, "carsales_csv_lines")
    base = scratch_path(spark, "csv-landing")
    return land_csv_lines(lines, f"{base}/bronze", f"{base}/quarantine")


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded CSV lines that cannot be loaded, with the reason."""
    lines = read_table(spark, root, "carsales_csv_lines")
    return csv_lines.quarantined(csv_lines.classify_lines(lines))


def csv_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: valid, invalid and blank line counts, byte-order mark, CRLF endings."""
    lines = read_table(spark, root, "carsales_csv_lines")
    return csv_lines.file_manifest(csv_lines.classify_lines(lines))


class CsvLanding:
    """Landed sale rows and quarantined lines as one stored table, so that a line changes sides in one commit."""

    LANDED, REPAIRED, QUARANTINED = "landed", "repaired", "quarantined"

    def __init__(self, spark: SparkSession, folder: str):
        self._store = PartitionedVersionedStore(spark, folder, "state")

    def _lines(self, *states: str) -> DataFrame | None:
        return self._store.read("csv_lines", list(states))

    def land(self, lines: DataFrame) -> None:
        """Parse uploaded lines and store the valid and the invalid ones, in place of any earlier landing."""
        classified = csv_lines.classify_lines(lines).where(F.col("kind").isin(csv_lines.KIND_VALID, csv_lines.KIND_INVALID))
        state = F.when(F.col("kind") == csv_lines.KIND_VALID, self.LANDED).otherwise(self.QUARANTINED)
        self._store.write("csv_lines", classified.withColumn("state", state).drop("kind", "has_bom", "has_cr"), removed=self._store.partitions("csv_lines"))

    def repair(self) -> None:
        """Move quarantined lines that can be repaired to the landed rows; the others stay.  A second run finds none."""
        waiting = self._lines(self.QUARANTINED)
        if waiting is None:
            return
        # Copies of a line are repaired alike, so file and line number tell which lines leave.
        found = csv_lines.repaired(waiting).checkpoint()
        left = waiting.join(found.select("file_name", "line_no", "line").distinct(), ["file_name", "line_no", "line"], "left_anti").checkpoint()
        done = self._lines(self.REPAIRED)
        moved = found if done is None else found.unionByName(done, allowMissingColumns=True)
        rows = moved.withColumn("state", F.lit(self.REPAIRED)).unionByName(left.withColumn("state", F.lit(self.QUARANTINED)), allowMissingColumns=True)
        self._store.write("csv_lines", rows, removed=[self.QUARANTINED])

    def rows(self, *states: str) -> DataFrame | None:
        """Typed sale rows, of all landed lines or of those in the given states."""
        lines = self._lines(*(states or (self.LANDED, self.REPAIRED)))
        return None if lines is None else lines.select("file_name", "line_no", *SALE_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Lines that still can't be loaded, with the reason."""
        lines = self._lines(self.QUARANTINED)
        return None if lines is None else lines.select("file_name", "line_no", "line", "reason")


def reload_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows of the quarantined CSV lines that could be repaired and were added to the landed rows."""
    lines = read_table(spark, root, "carsales_csv_lines")
    landing = CsvLanding(spark, scratch_path(spark, "csv-repair"))
    landing.land(lines)
    landing.repair()
    rows = landing.rows(CsvLanding.REPAIRED)
    return csv_lines.valid_rows(csv_lines.classify_lines(lines.where("false"))) if rows is None else rows


# -- API responses -----------------------------------------------------------------------

def land_api_responses(responses: DataFrame, bronze_path: str, quarantine_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten loadable responses into sale rows, set the others aside; return the rows (with the responses' columns ``keep``)."""
    api_json.quarantined(responses).write.mode("errorifexists").parquet(quarantine_path)
    return land(api_json.records(responses, keep), bronze_path)


def ingest_api_json(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows of every record of every loadable API response, landed as Parquet."""
    responses = read_table(spark, root, "carsales_api_json")
    base = scratch_path(spark, "api-landing")
    return land_api_responses(responses, f"{base}/bronze", f"{base}/quarantine")


def api_response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Saved API responses that give no records: failed fetches and unreadable bodies."""
    return api_json.quarantined(read_table(spark, root, "carsales_api_json"))


def api_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types that the API's records really carry, those that loading ignores included, and since when."""
    return api_json.field_types(read_table(spark, root, "carsales_api_json"))


def api_refetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses whose body repeats an earlier fetch."""
    return api_json.refetched(read_table(spark, root, "carsales_api_json"))


API_REFETCHED_PAGES_SQL = """
WITH ok AS (SELECT response_id, body FROM carsales_api_json WHERE http_status = 200),
g AS (SELECT body, min(response_id) AS first_response_id, count(*) AS copies
      FROM ok GROUP BY body HAVING count(*) > 1)
SELECT ok.response_id, g.first_response_id, g.copies
FROM ok JOIN g ON ok.body = g.body WHERE ok.response_id <> g.first_response_id
"""
