"""DuckDB SQL fragments shared across queries."""

LEDGER_COLUMNS = "seq, member, date, trx_type, device, value, discount"

DATED = "(SELECT * FROM coded_ledger WHERE date IS NOT NULL AND value IS NOT NULL)"
PURCHASES = f"(SELECT * FROM {DATED} WHERE trx_type = 'Purchase')"
ENTRIES = "(SELECT DISTINCT * FROM new_entries)"
WITHOUT_RETURNS = "(SELECT * FROM raw_ledger WHERE trx_type IS DISTINCT FROM 'Return')"

RENAMED_DEVICE = """CASE device WHEN 'Loyalty' THEN 'Payment'
    WHEN 'Financial Voucher' THEN 'Loyalty Voucher' ELSE device END"""

TIMELINE = "PARTITION BY member ORDER BY date, trx_type, seq"


def member_code_sql(ordinal: str, max_ordinal: str) -> str:
    """Build an expression that formats an ordinal as a zero-padded member code."""
    num_digits = f"length({ordinal}::VARCHAR)"
    width = f"greatest({num_digits}, length(({max_ordinal})::VARCHAR) - {num_digits})"
    return f"lpad({ordinal}::VARCHAR, {width}::INT, '0')"


def discount_flag_sql(threshold: str) -> str:
    """Build a predicate that checks whether a row's discount ratio is at least the threshold."""
    return f"""coalesce(CASE WHEN value::DOUBLE + discount::DOUBLE = 0 THEN discount > 0
        ELSE discount::DOUBLE / (value::DOUBLE + discount::DOUBLE) >= {threshold} END, false)"""


def date_spine_sql(relation: str) -> str:
    """Build a daily date spine from the relation's minimum to its maximum `date`."""
    return f"""(SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM {relation})"""


def running_balance_sql(ledger: str = "coded_ledger") -> str:
    """Build a subquery adding movements, running sums and opening credits to complete rows.

    Orphan redemptions are excluded.
    """
    return f"""(
    WITH complete AS (
        SELECT * FROM {ledger} WHERE date IS NOT NULL AND trx_type IS NOT NULL AND value IS NOT NULL
    ), matched AS (
        SELECT *, CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS movement
        FROM complete c
        WHERE trx_type <> 'Redemption' OR EXISTS (
            SELECT 1 FROM complete p
            WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
    ), summed AS (
        SELECT *, sum(movement) OVER ({TIMELINE}) AS running,
               coalesce(lead(movement) OVER ({TIMELINE}), 0) AS next_movement
        FROM matched
    )
    SELECT *, greatest(-min(running) OVER (PARTITION BY member), 0) AS opening,
           greatest(-min(movement) OVER (PARTITION BY member), 0) AS largest_spend
    FROM summed)"""


def prepared(ledger: str = "coded_ledger", top_up: str = "opening") -> str:
    """Build the prepared ledger subquery with a 10% discount threshold."""
    return f"""(
    SELECT {LEDGER_COLUMNS},
           greatest(movement, 0)::DECIMAL(18,2) AS voucher_act,
           least(next_movement, 0)::DECIMAL(18,2) AS voucher_red,
           (running + {top_up})::DECIMAL(18,2) AS voucher_cumsum,
           (CASE WHEN trx_type = 'Activation'
                 THEN lead(date) OVER ({TIMELINE}) - date END)::INT AS delta_a,
           (CASE WHEN trx_type = 'Purchase'
                 THEN lead(date) OVER (PARTITION BY member, trx_type ORDER BY date, seq) - date
            END)::INT AS delta_p,
           trx_type = 'Purchase' AND voucher_red < 0 AS p_v_red,
           trx_type = 'Purchase' AND voucher_red = 0 AND voucher_cumsum > 0 AS p_v_miss,
           trx_type = 'Purchase' AND voucher_cumsum = 0 AS p_v_empty,
           {discount_flag_sql("0.1::DOUBLE")} AS p_discount
    FROM {running_balance_sql(ledger)} WHERE trx_type <> 'Redemption')"""


RUNNING_BALANCES = running_balance_sql()
PREPARED = prepared()
