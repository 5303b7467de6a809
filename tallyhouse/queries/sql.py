"""Shared DuckDB SQL fragments. They reimplement every rule independently to cross-check the library."""

FIELDS = "transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category, status"
CLEANED_FIELDS = """transaction_id, account_id, parsed_date AS transaction_date, parsed_amount AS amount,
                    parsed_type AS transaction_type, merchant_category, status"""
SCORE_FIELDS = "account_id, recency_days, frequency, monetary_avg, r_score, f_score, m_score, rfm_total, segment"
NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
                    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def upper_and_strip(expr: str) -> str:
    """Build SQL that uppercases ``expr`` and strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace(upper({expr}), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')"


# ``judged``: raw records with parsed values and validation results. ``kept``: deduplicated to the first record per ID.
VALIDATED_CTES = rf"""
readings AS (
    SELECT *,
           {upper_and_strip("transaction_type")} AS parsed_type,
           CASE WHEN transaction_date SIMILAR TO '\d{{4}}-\d\d?-\d\d?' AND transaction_date NOT LIKE '0000%'
                THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS ymd,
           CASE WHEN transaction_date SIMILAR TO '\d\d?/\d\d?/\d{{4}}' AND transaction_date NOT LIKE '%0000'
                THEN transaction_date END AS slashed,
           try_strptime(slashed, '%d/%m/%Y')::DATE AS dmy,
           try_strptime(slashed, '%m/%d/%Y')::DATE AS mdy,
           coalesce(ymd, dmy, mdy) AS parsed_date,
           CASE WHEN amount SIMILAR TO {NUMBER_PATTERN} THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS parsed_amount,
           make_timestamp(epoch_us(received_at))::DATE AS arrival_date
    FROM raw_transactions),
judged AS (
    SELECT *,
           (abs(parsed_amount) >= 5000)::INT AS is_flagged,
           CASE WHEN parsed_type IS NULL OR parsed_type NOT IN ('DEBIT', 'CREDIT', 'TRANSFER', 'FEE')
                    THEN 'invalid_transaction_type'
                WHEN parsed_date IS NULL THEN 'unparseable_date'
                WHEN parsed_amount IS NULL THEN 'null_amount' END AS rejection_reason,
           rejection_reason IS NULL AS is_clean,
           is_clean AND transaction_id IS NOT NULL AND account_id IS NOT NULL
               AND coalesce(status IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED'), false) AS is_loadable
    FROM readings),
kept AS (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)"""

# ``appended``: the stored transactions plus the new loadable records from the feed.
APPENDED_CTES = f"""{VALIDATED_CTES},
appended AS (
    SELECT {FIELDS}, false AS is_new FROM stored_transactions
    UNION ALL
    SELECT {CLEANED_FIELDS}, true FROM kept ANTI JOIN stored_transactions USING (transaction_id) WHERE is_loadable)"""

# ``valid_customers``: the typed rows of the customer file that meet every constraint.
VALID_CUSTOMERS_CTES = r"""
sole AS (SELECT * FROM (SELECT DISTINCT * FROM raw_customers) QUALIFY count(*) OVER (PARTITION BY account_id) = 1),
valid_customers AS (
    SELECT * REPLACE (TRY_CAST(age AS INT) AS age, TRY_CAST(customer_since AS DATE) AS customer_since) FROM sole
    WHERE account_id IS NOT NULL AND full_name IS NOT NULL AND province IS NOT NULL
      AND sole.age SIMILAR TO '\d+' AND TRY_CAST(sole.age AS INT) BETWEEN 18 AND 100
      AND sole.customer_since SIMILAR TO '\d{4}-\d\d-\d\d' AND year(TRY_CAST(sole.customer_since AS DATE)) > 0
      AND account_type IN ('CHEQUING', 'SAVINGS', 'BUSINESS'))"""


def build_file_load_ctes(
    stored_ids_query: str = "SELECT NULL::VARCHAR AS transaction_id",
) -> str:
    """Build the CTEs ``file_rows`` (first record per ID in each file) and ``loaded`` (those inserted nightly)."""
    return f"""{VALIDATED_CTES},
file_rows AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id, transaction_id) AS copies FROM judged
    QUALIFY row_number() OVER (PARTITION BY delivery_id, transaction_id ORDER BY ingest_seq) = 1),
loaded AS (
    SELECT delivery_id, {CLEANED_FIELDS}, is_flagged
    FROM file_rows ANTI JOIN ({stored_ids_query}) USING (transaction_id)
    WHERE is_clean AND delivery_id NOT IN (SELECT delivery_id FROM file_rows WHERE is_clean AND NOT is_loadable)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1)"""


def build_score_ctes(
    source_table: str = "stored_transactions", days: str | None = None
) -> str:
    """Build per-account ``metrics`` and ``scores`` CTEs, over all dates or per ``as_of_date`` in the ``days`` query.

    Ranks suffice because a value exceeds the k-th tertile exactly when more than k/3 of the other accounts are lower.
    """
    as_of_join = "(SELECT DATE '2024-06-30' AS as_of_date) ON true"
    if days:
        as_of_join = f"({days}) ON transaction_date <= as_of_date"

    def build_bin_expr(metric: str) -> str:
        scaled_rank = (
            f"3 * (rank() OVER (PARTITION BY as_of_date ORDER BY {metric}) - 1)"
        )
        return f"(1 + ({scaled_rank} > other_accounts)::INT + ({scaled_rank} > 2 * other_accounts)::INT)"

    return f"""
metrics AS (
    SELECT as_of_date, account_id,
           min(transaction_date) AS first_date,
           max(transaction_date) AS last_date,
           (as_of_date - last_date)::INT AS recency_days,
           count(*) AS frequency,
           sum(abs(amount))::DECIMAL(28, 2) AS total_spend,
           (total_spend * 100)::HUGEINT / (frequency * 100) AS monetary_avg,
           count(*) OVER (PARTITION BY as_of_date) - 1 AS other_accounts
    FROM {source_table} JOIN {as_of_join}
    WHERE status = 'COMPLETED' GROUP BY as_of_date, account_id),
binned AS (
    SELECT *, 4 - {build_bin_expr("recency_days")} AS r_score, {build_bin_expr("frequency")} AS f_score,
           {build_bin_expr("monetary_avg")} AS m_score
    FROM metrics),
scores AS (
    SELECT *, r_score + f_score + m_score AS rfm_total,
           CASE WHEN rfm_total >= 8 THEN 'HIGH_VALUE'
                WHEN rfm_total >= 6 AND r_score = 3 THEN 'NEW_CUSTOMER'
                WHEN rfm_total >= 4 THEN 'AT_RISK'
                ELSE 'DORMANT' END AS segment
    FROM binned)"""


SCORE_CTES = build_score_ctes()


def round_half_up(expr: str, scale: int) -> str:
    """Build SQL that rounds ``expr`` as a decimal, because DuckDB rounds a double by its binary value."""
    return f"round(({expr})::DECIMAL(38, 9), {scale})::DOUBLE"
