"""SQL fragments shared by the reference SQL of several jobs.

The reference SQL states in DuckDB what a job returns, over views named after
the source tables. Tests run it and compare with the Spark job.
"""

# Revenue text read as a whole number: optional white space around an
# optional minus sign and 1 to 18 ASCII digits, else NULL.
REVENUE_BIGINT = (
    "CASE WHEN regexp_matches(Revenue, '^\\s*-?[0-9]{1,18}\\s*$') "
    "THEN CAST(regexp_extract(Revenue, '^\\s*(-?[0-9]{1,18})\\s*$', 1) AS BIGINT) END"
)

# Each sale's row with the greatest updated_at.
CURRENT_SALES = (
    "current_sales AS (SELECT * FROM sale_records "
    "QUALIFY row_number() OVER (PARTITION BY Sale_ID ORDER BY updated_at DESC) = 1)"
)

# Calendar date of Year, Month, Day, NULL when it does not exist.
SALE_DATE = "TRY(make_date(Year, Month, Day))"

# Model category: text before the first hyphen, or the whole ID.
MODEL_CATEGORY = "split_part(Model_ID, '-', 1)"

# Model name: text between the first and second hyphen, NULL without a hyphen.
MODEL_NAME = "CASE WHEN strpos(Model_ID, '-') > 0 THEN split_part(Model_ID, '-', 2) END"


def normalized(column: str) -> str:
    """Trim, collapse white space, upper-case; blank becomes NULL."""
    return (f"nullif(upper(trim(regexp_replace({column}, '[ \\t\\r\\n]+', ' ', 'g'))), '')")
