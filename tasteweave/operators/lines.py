"""Parse lines of text into typed ratings.

The record format is `user,item,rating`. Trailing commas are ignored, quotes are treated as literals, ids are
read verbatim and may be empty, and the rating is a finite decimal number with optional surrounding whitespace.
A file's first line is always treated as its header, and every occurrence of that line is dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tasteweave.functions import aliased_columns, quote_identifiers
from tasteweave.functions.numeric import is_finite

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def drop_header(lines: DataFrame, header: str | bytes) -> DataFrame:
    """Remove every `line` equal to `header`, byte for byte."""
    return lines.filter(col("line").cast("binary") != lit(header).cast("binary"))


def drop_lines_containing(lines: DataFrame, token: str = "user_id") -> DataFrame:
    return lines.filter(~col("line").contains(token))


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header` to (file_name, line_no, line) rows from multiple files.

    The join key includes the line text as well as the file name, so a very large file is spread across all tasks.
    """
    headers = lines.groupBy("file_name").agg(
        *aliased_columns(line="min_by(line, line_no)", is_header="true")
    )
    return lines.join(headers, ["file_name", "line"], "left").fillna(
        {"is_header": False}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed user_id, item_id and rating, plus a rejection `reason` that is null for valid lines."""
    tokenized = lines.selectExpr(
        "*", "split(trim(TRAILING ',' FROM line), ',', 4) AS fields"
    )
    rating_expr = f"if(get(fields, 2) RLIKE r'{_DECIMAL_PATTERN}', try_cast(get(fields, 2) AS double), NULL)"
    return tokenized.selectExpr("*", f"{rating_expr} AS rating").selectExpr(
        *quote_identifiers(lines.columns),
        "get(fields, 0) AS user_id",
        "get(fields, 1) AS item_id",
        "rating",
        f"""CASE WHEN size(fields) < 3 THEN 'too_few_fields'
                 WHEN size(fields) > 3 THEN 'too_many_fields'
                 WHEN NOT {is_finite("rating")} THEN 'bad_rating' END AS reason""",
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set `line` to null for valid rows before they are stored, since the typed columns make it redundant."""
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
