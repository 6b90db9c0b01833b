"""CSV source for readings delivered by utilities: UTF-8, semicolon-delimited, with a header and dd/MM/yyyy dates."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.schemas import SCHEMAS, to_ddl

# An unquoted empty field is null and a quoted one is an empty string. Quotes are escaped by doubling.
DELIVERY_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "dd/MM/yyyy",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default a file stream skips files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Cap the micro-batch size to limit reprocessing after a restart.
_FILES_PER_BATCH = 10_000


def read_delivery_stream(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read a folder of delivery files as a streaming DataFrame of readings.

    Records that do not match the schema keep their raw text in `malformed_record`. Fields may contain line
    breaks, so files are not splittable and large deliveries should arrive as many files.

    Unless `line_separator` is given, it is detected per file, and occurrences inside a field are
    normalized to a line feed.
    """
    schema = to_ddl({**SCHEMAS["readings"], "malformed_record": "string"})
    return spark.readStream.options(
        **DELIVERY_CSV_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxFilesPerTrigger=_FILES_PER_BATCH,
    ).csv(
        str(folder),
        schema,
        multiLine=True,
        lineSep=line_separator,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed_record",
        # Empty strings are read as null by default, so use a sentinel that never appears in the data.
        nullValue=uuid.uuid4().hex,
    )
