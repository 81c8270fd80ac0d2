"""What the reports return, as DuckDB SQL over the tables that they read.

Each constant is named for the report in :mod:`landfall.plans.queries` that it
states.  The views are the clean tables (``clean_orders``, ``clean_customers``,
``clean_items``), ``dead_letters``, ``changes``, the landed ``documents`` with
their typed values and item ``elements``, ``raw_edits``, the typed
``accounts`` rows and ``versions``, the account dimension.
"""

PENDING_CHANGES = """
SELECT action, is_update, count(*) FROM changes
WHERE batch_minute > '2026-06-14 12:00:00' AND batch_minute <= '2026-06-14 13:00:00' GROUP BY ALL
"""

# Edits count from the minute in which their row landed until one deletes it.
_APPLIED = """
WITH timely AS (
    SELECT e.*, d.arrived_at FROM raw_edits e JOIN documents d ON e.path = d.source_file AND e.line_no = d.line_no
    WHERE date_trunc('minute', e.edited_at) >= date_trunc('minute', d.arrived_at)
), applied AS (
    SELECT * FROM timely e WHERE NOT EXISTS (
        SELECT 1 FROM timely x WHERE x.path = e.path AND x.line_no = e.line_no AND x.action = 'DELETE'
        AND (x.edited_at < e.edited_at OR x.edited_at = e.edited_at AND x.edit_id < e.edit_id))
)
"""

EDIT_ACTIVITY_SUMMARY = f"""{_APPLIED}
SELECT CAST(edited_at AS DATE), action, count(*), count(a.edit_id), count(*) - count(a.edit_id)
FROM raw_edits LEFT JOIN (SELECT edit_id FROM applied) a USING (edit_id) GROUP BY 1, 2
"""

RAW_ORDERS_STATE_AT = f"""{_APPLIED}
SELECT d.source_file, d.line_no, d.arrived_at, CASE WHEN e.edits > 0 THEN e.texts[1] ELSE d.raw_json END, coalesce(e.edits, 0)
FROM documents d LEFT JOIN (
    SELECT path, line_no, count(*) AS edits, list(new_line ORDER BY edited_at DESC, edit_id DESC) AS texts, bool_or(action = 'DELETE') AS deleted
    FROM applied WHERE edited_at < '2026-06-15' GROUP BY ALL
) e ON e.path = d.source_file AND e.line_no = d.line_no
WHERE d.arrived_at < '2026-06-15' AND NOT coalesce(e.deleted, false)
"""

_ORDER_QUALIFIES = "order_id IS NOT NULL AND customer_id IS NOT NULL AND status IN ('COMPLETED', 'PENDING', 'CANCELLED')"
_ITEM_QUALIFIES = "qty > 0 AND unit_price >= 0"

TYPED_ORDERS_ONE_PASS = f"SELECT order_id, order_date, status, customer_id FROM documents WHERE {_ORDER_QUALIFIES}"

TYPED_ITEMS_ONE_PASS = f"SELECT order_id, item_id, product, qty, unit_price FROM elements WHERE {_ITEM_QUALIFIES}"

CUSTOMER_CANDIDATES = """
SELECT DISTINCT customer_id, name, email, country FROM documents WHERE customer_id IS NOT NULL AND email IS NOT NULL
"""

REJECTS_ONE_PASS = """
SELECT source_file, line_no, 0, 'ORDERS_CUSTOMERS',
       CASE WHEN order_id IS NULL THEN 'Missing order_id' WHEN customer_id IS NULL THEN 'Missing customer_id'
            WHEN email IS NULL THEN 'Missing email' ELSE 'Invalid status value' END
FROM documents
WHERE order_id IS NULL OR customer_id IS NULL OR email IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')
UNION ALL
SELECT source_file, line_no, item_no, 'ORDER_ITEMS', CASE WHEN qty <= 0 THEN 'Invalid quantity' ELSE 'Negative unit_price' END
FROM elements WHERE qty <= 0 OR unit_price < 0
"""

ROW_CONSERVATION_AUDIT = f"""
WITH judged AS (
    SELECT 'document' AS level, coalesce({_ORDER_QUALIFIES}, false) AS loaded,
           coalesce(order_id IS NULL OR customer_id IS NULL OR email IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED'), false) AS rejected
    FROM documents
    UNION ALL SELECT 'item', coalesce({_ITEM_QUALIFIES}, false), coalesce(qty <= 0 OR unit_price < 0, false) FROM elements
), kinds(outcome, loaded, rejected) AS (
    VALUES ('loaded_only', true, false), ('rejected_only', false, true), ('both', true, true), ('neither', false, false)
)
SELECT l.level, k.outcome, (SELECT count(*) FROM judged j WHERE j.level = l.level AND j.loaded = k.loaded AND j.rejected = k.rejected)
FROM (VALUES ('document'), ('item')) l(level), kinds k
"""

ORDER_VALUE_BY_DAY = """
SELECT CAST(o.order_date AS DATE), count(DISTINCT o.order_id), count(i.order_id), coalesce(sum(i.qty), 0), coalesce(sum(i.qty * i.unit_price), 0)
FROM clean_orders o LEFT JOIN clean_items i ON o.order_id = i.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_ORDER_SUMMARY = """
SELECT o.customer_id, count(DISTINCT o.order_id), min(o.order_date), max(o.order_date), coalesce(sum(i.qty * i.unit_price), 0)
FROM clean_orders o LEFT JOIN clean_items i ON o.order_id = i.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_UNITS = """
SELECT rank() OVER (ORDER BY sum(qty) DESC) AS place, product, sum(qty), count(*) FROM clean_items GROUP BY product QUALIFY place <= 20
"""

COUNTRY_CUSTOMER_COUNTS = "SELECT country, count(*), count(DISTINCT customer_id) FROM clean_customers GROUP BY country"

ORDERS_MISSING_CUSTOMER = """
SELECT order_id, order_date, status, customer_id FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
"""

ITEMS_WITHOUT_ORDER = """
SELECT order_id, item_id, product, qty, unit_price FROM clean_items i
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
"""

PRODUCT_PRICE_VARIANTS = """
SELECT product, count(DISTINCT unit_price), min(unit_price), max(unit_price), count(*)
FROM clean_items WHERE product IS NOT NULL GROUP BY product HAVING count(DISTINCT unit_price) > 1
"""

SORTED_CLEAN_ITEMS = """
SELECT rank() OVER (ORDER BY order_id NULLS LAST, item_id NULLS LAST), order_id, item_id, product, qty, unit_price FROM clean_items
"""

RECENT_REJECTS = """
SELECT rank() OVER (ORDER BY rejected_at DESC), rejected_at, source_file, line_no, item_no, source_table, error_message FROM dead_letters
"""

DEAD_LETTER_REASONS_BY_DAY = """
SELECT CAST(rejected_at AS DATE), source_table, error_message, count(*), count(DISTINCT (source_file, line_no)) FROM dead_letters GROUP BY 1, 2, 3
"""

REJECT_RATE_MONITOR = """
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(rejected_at)), date_trunc('hour', max(rejected_at)), INTERVAL 1 HOUR)) AS hour FROM dead_letters
), counted AS (
    SELECT h.hour, r.error_message, (SELECT count(*) FROM dead_letters d WHERE date_trunc('hour', d.rejected_at) = h.hour AND d.error_message = r.error_message) AS n
    FROM hours h, (SELECT DISTINCT error_message FROM dead_letters) r
), compared AS (SELECT *, lag(n) OVER (PARTITION BY error_message ORDER BY hour) AS previous FROM counted)
SELECT hour, error_message, n, previous, coalesce(n >= 10 AND n > 2 * previous, false) FROM compared
"""

TOP_CUSTOMERS_SHARE = """
SELECT rank() OVER (ORDER BY count(*) DESC) AS place, customer_id, count(*), count(*) / (SELECT count(*) FROM clean_orders)
FROM clean_orders GROUP BY customer_id QUALIFY place <= 10
"""

TABLE_COUNTS = """
SELECT 'orders_raw', count(*) FROM documents UNION ALL SELECT 'accounts_raw', count(*) FROM accounts
UNION ALL SELECT 'orders_pending', 0 UNION ALL SELECT 'orders', count(*) FROM clean_orders
UNION ALL SELECT 'customers', count(*) FROM clean_customers UNION ALL SELECT 'order_items', count(*) FROM clean_items
UNION ALL SELECT 'rejected_records', count(*) FROM dead_letters UNION ALL SELECT 'accounts_scd2', count(*) FROM versions
"""

APPROX_DISTINCT_CUSTOMERS_PER_DAY = """
SELECT CAST(order_date AS DATE), count(DISTINCT customer_id), count(*) FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

DUPLICATE_DOCUMENT_REPORT = """
SELECT order_id, count(*), count(DISTINCT raw_json), count(DISTINCT source_file), min(arrived_at), max(arrived_at)
FROM documents WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

CUSTOMER_ATTRIBUTE_CONFLICTS = """
SELECT customer_id, count(*), count(DISTINCT name), count(DISTINCT email), count(DISTINCT country), count(DISTINCT lower(trim(email)))
FROM documents WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT email) > 1 OR count(DISTINCT country) > 1
"""

LATE_ORDER_REPORT = """
SELECT CAST(floor((epoch_us(arrived_at) - epoch_us(order_date)) / 86400000000) AS BIGINT), count(*), count(DISTINCT order_id)
FROM documents WHERE order_date IS NOT NULL GROUP BY 1
"""

ITEM_KEY_COLLISIONS = """
WITH ids AS (SELECT source_file, line_no, order_id, item_id, count(*) AS n FROM elements GROUP BY ALL)
SELECT source_file, line_no, order_id, sum(n), coalesce(sum(n) FILTER (item_id IS NULL), 0) AS without_id, count(*) FILTER (item_id IS NOT NULL AND n > 1) AS repeated
FROM ids GROUP BY ALL HAVING without_id > 0 OR repeated > 0
"""

ITEMS_PER_ORDER_DISTRIBUTION = "SELECT n_items, count(*) FROM documents GROUP BY n_items"

APPROX_TOP_CUSTOMERS = """
WITH known AS (SELECT * FROM documents WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS n, n / (SELECT count(*) FROM known) AS share FROM known GROUP BY customer_id HAVING share >= 0.01
"""

ACCOUNTS_SCD2_INITIAL_LOAD = """
SELECT account_id, customer_id, account_type, status, balance, branch, updated_at, NULL, true FROM accounts WHERE arrived_at < '2026-06-01'
"""

SCD2_VERSION_COUNTS = "SELECT count(*), count(*) FILTER (is_current), count(*) FILTER (NOT is_current) FROM versions"

SCD2_KEY_HISTORY = """
SELECT rank() OVER (ORDER BY valid_from NULLS LAST), account_id, status, balance, branch, valid_from, valid_to, is_current
FROM versions WHERE account_id = (SELECT min(account_id) FROM versions)
"""

SCD2_AS_OF = "SELECT * FROM versions WHERE valid_from <= '2026-06-10' AND (valid_to > '2026-06-10' OR valid_to IS NULL)"

SCD2_CURRENT = "SELECT * FROM versions WHERE is_current"

TYPED_ACCOUNTS_ONE_PASS = """
SELECT source_file, line_no, account_id, customer_id, account_type, status, balance, branch, updated_at FROM accounts
"""

ACCOUNT_LATEST_PER_KEY = """
SELECT account_id, customer_id, account_type, status, balance, branch, updated_at FROM accounts WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, arrived_at DESC, source_file DESC, line_no DESC) = 1
"""

SCD1_ACCOUNTS_UPSERT = """
SELECT account_id, customer_id, account_type, status, balance, branch, updated_at FROM accounts WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date_trunc('minute', arrived_at) DESC, updated_at DESC NULLS LAST, arrived_at DESC, source_file DESC, line_no DESC) = 1
"""

ACCOUNT_CURRENT_BY_BRANCH = """
SELECT branch, account_type, count(DISTINCT account_id), count(*), sum(balance) FROM versions WHERE is_current GROUP BY ALL
"""

ACCOUNT_DAILY_SNAPSHOT = """
SELECT d.t, v.status, count(*), count(DISTINCT v.account_id), sum(v.balance)
FROM (SELECT unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-28', INTERVAL 1 DAY)) AS t) d
JOIN versions v ON v.valid_from <= d.t AND (v.valid_to > d.t OR v.valid_to IS NULL) GROUP BY ALL
"""

ACCOUNT_CHANGES_BETWEEN = """
WITH states AS (
    SELECT t, account_id, count(*) AS n, list_sort(list(DISTINCT concat_ws('|', coalesce(status, '-'), coalesce(CAST(balance AS VARCHAR), '-'),
           coalesce(branch, '-'), coalesce(account_type, '-'), coalesce(CAST(customer_id AS VARCHAR), '-')))) AS held
    FROM (VALUES (TIMESTAMP '2026-06-07'), (TIMESTAMP '2026-06-14')) d(t)
    JOIN versions ON valid_from <= t AND (valid_to > t OR valid_to IS NULL) WHERE account_id IS NOT NULL GROUP BY ALL
), a AS (SELECT * FROM states WHERE t = '2026-06-07'), b AS (SELECT * FROM states WHERE t = '2026-06-14')
SELECT coalesce(a.account_id, b.account_id), CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END,
       coalesce(a.n, 0), coalesce(b.n, 0)
FROM a FULL JOIN b ON a.account_id = b.account_id WHERE a.held IS DISTINCT FROM b.held
"""

ACCOUNT_CHANGE_KINDS = """
SELECT account_id, valid_from, status IS DISTINCT FROM lag(status) OVER w, balance IS DISTINCT FROM lag(balance) OVER w,
       branch IS DISTINCT FROM lag(branch) OVER w, account_type IS DISTINCT FROM lag(account_type) OVER w
FROM versions WHERE account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST, valid_to NULLS LAST, balance NULLS FIRST, status NULLS FIRST, branch NULLS FIRST)
QUALIFY row_number() OVER w > 1
"""

ACCOUNT_STATUS_DURATIONS = """
SELECT status, count(*), sum(epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000, count(DISTINCT account_id)
FROM versions WHERE valid_to >= valid_from GROUP BY status
"""

ORDERS_WITH_ACCOUNT_AS_OF = """
SELECT o.order_id, o.order_date, o.customer_id, v.account_id, v.account_type, v.status, v.balance, v.branch
FROM clean_orders o LEFT JOIN versions v
ON v.customer_id = o.customer_id AND v.valid_from <= o.order_date AND (v.valid_to > o.order_date OR v.valid_to IS NULL)
"""
