"""DuckDB SQL equivalents of the ``files`` queries that do not decode input files."""

from pricewatch import schemas

_ROUND_TRIP_EXPRESSIONS = {
    schemas.ID: "{0}",
    schemas.NUMBER: "CASE WHEN isfinite({0}) THEN {0} END AS {0}",
    schemas.TEXT: "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN {0} END AS {0}",
}

WRITE_SNAPSHOT_CSV = f"""
SELECT {", ".join(_ROUND_TRIP_EXPRESSIONS[field.dataType].format(field.name) for field in schemas.SNAPSHOT_ROWS)}
FROM snapshot_rows
"""

SPLIT_SNAPSHOT_CSV = f"SELECT row_number() OVER (ORDER BY row_id) AS position, * FROM ({WRITE_SNAPSHOT_CSV})"
