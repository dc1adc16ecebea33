"""DuckDB SQL fragments shared by the `*_sql` modules.

The SQL favours readability over performance and deliberately uses a different approach from the Spark code.
"""

SALE_LINES = "(SELECT DISTINCT * FROM pos_lines)"
ORDERS = "(SELECT DISTINCT * FROM pos_orders)"
PAYMENTS = "(SELECT DISTINCT * FROM pos_payments)"
DONE_MOVES = "(SELECT DISTINCT * FROM stock_moves WHERE state = 'done')"
INTERNAL_STOCK = "(SELECT * FROM stock_quants WHERE usage = 'internal')"
DRIVE_FILES = "(SELECT DISTINCT * FROM drive_files)"

SEASON_START = "TIMESTAMP '2024-03-01 08:00:00'"
SEASON_END = "TIMESTAMP '2024-11-30 17:00:00'"

SECTION_TITLE = r"""
    coalesce(array_to_string(list_transform(regexp_extract_all(category, '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '')
    || CASE location WHEN 'SP/Stock' THEN '-Shop' ELSE '-Warehouse' END"""


def local_month(ts: str) -> str:
    """Build an expression that truncates a UTC timestamp to the first day of its month in local time."""
    return f"date_trunc('month', {ts} + INTERVAL 1 HOUR)::DATE"


def money_sum(amount: str, condition: str = "true") -> str:
    """Build an expression that sums an amount over the rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def qty_sum(qty: str, condition: str = "true") -> str:
    """Build an expression that sums a quantity over the rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({qty}) FILTER ({condition}), 0)::DECIMAL(28,3)"


TAKINGS_BY_METHOD = f"""
    {money_sum("amount", "method = 'Cash'")} AS cash,
    {money_sum("amount", "method = 'Transfer'")} AS transfer,
    {money_sum("amount", "method = 'POS'")} AS pos"""
ACCOUNT_SUM = money_sum("amount", "method = 'Customer Account'") + " AS account"
OTHER_SUM = (
    money_sum("amount", "method NOT IN ('Cash', 'Transfer', 'POS', 'Customer Account')")
    + " AS other"
)
TAKINGS_TOTAL = (
    money_sum("amount", "method IN ('Cash', 'Transfer', 'POS')") + " AS takings"
)
DEPOSIT_IN_OUT_COLUMNS = """
    CASE WHEN amount < 0 THEN abs(amount) END AS amount_in,
    CASE WHEN amount >= 0 THEN amount END AS amount_out"""


def _round_to_hundredths(value: str, over: str = "1") -> str:
    """Build an expression for `abs(value) / over` as an integer number of hundredths, rounded half-even."""
    numerator = f"(abs({value}) * 1000)::HUGEINT"
    denominator = f"(10 * {over})"
    return f"""({numerator} // {denominator} + CASE
        WHEN 2 * ({numerator} % {denominator}) > {denominator} THEN 1
        WHEN 2 * ({numerator} % {denominator}) = {denominator} THEN ({numerator} // {denominator}) % 2 ELSE 0 END)"""


def format_number(value: str, over: str = "1") -> str:
    """Build an expression that formats `value / over` like `-1,234.50`, or as an empty string if null."""
    hundredths = _round_to_hundredths(f"({value})::DECIMAL(28,3)", over)
    return f"""coalesce(CASE WHEN {value} < 0 THEN '-' ELSE '' END || format('{{:,}}', ({hundredths} // 100)::BIGINT)
        || '.' || lpad(({hundredths} % 100)::VARCHAR, 2, '0'), '')"""


def short_label(label: str) -> str:
    """Build an expression that shortens a product label to the form shown in reports."""
    words = f"string_split({label}, ' ')"
    paren_word_index = f"list_position(list_transform({words}, lambda word: contains(word, '(')), true)"
    return f"""CASE
        WHEN len({words}) = 1 OR (len({words}) = 2 AND contains({label}, '(')) THEN {label}
        WHEN NOT contains({label}, '(') THEN {words}[-1]
        WHEN {paren_word_index} = 1 THEN '' ELSE {words}[{paren_word_index} - 1] END"""


def file_name(path: str) -> str:
    """Build an expression for the file name of a path (the part after the last slash)."""
    return f"string_split({path}, '/')[-1]"


def folder(path: str) -> str:
    """Build an expression for the parent directory of a path (the part before the last slash)."""
    return f"regexp_extract({path}, '(?s)^(.*)/', 1)"


def stem(name: str) -> str:
    """Build an expression that strips the extension from a file name."""
    return rf"regexp_replace({name}, '(?s)^(.*[^.].*)\.[^.]*$', '\1')"


def with_qty_text(relation: str, qty: str, long: bool = False) -> str:
    """Build a subquery that adds `packs`, `rest` and `qty_text` to `relation` from its `qty`, `category` and `uom`."""
    if long:
        unit_names = (
            "['Piece(s)', 'Piece(s)']",
            "['Pack(s)', 'Strand(s)']",
            "['Bundle(s)', 'Yard(s)']",
        )
    else:
        unit_names = "['Pc', 'Pc']", "['Pck', 'S']", "['B', 'Y']"
    skip_pack_split = "false" if long else f"{qty} < 0"
    return rf"""(
        WITH sized AS (
            SELECT *, ({qty}::DECIMAL(28,3) * 1000)::HUGEINT AS milli,
                CASE WHEN {skip_pack_split} THEN NULL WHEN category = 'SEGO' THEN 1000
                     WHEN category = 'ASO OKE' THEN 8000 WHEN uom = 'Yards' THEN 15000 END AS per_pack
            FROM {relation}),
        divided AS (SELECT *, (milli % per_pack + per_pack) % per_pack AS left_over FROM sized),
        split AS (
            SELECT *, ((milli - left_over) // per_pack)::BIGINT AS packs,
                ({_round_to_hundredths("left_over::INT * 0.001")}::INT * 0.01)::DECIMAL(18,2) AS rest,
                CASE per_pack WHEN 1000 THEN {unit_names[0]} WHEN 8000 THEN {unit_names[1]} ELSE {unit_names[2]} END AS called,
                CASE WHEN {skip_pack_split}
                     THEN '-' || ({_round_to_hundredths(f"{qty}::DECIMAL(28,3)")}::DECIMAL(28,0) * 0.01)::VARCHAR
                     ELSE {qty}::VARCHAR END AS plain
            FROM divided)
        SELECT * EXCLUDE (milli, per_pack, left_over, called, plain), CASE
            WHEN packs IS NULL THEN regexp_replace(plain, '(\.\d+?)0*$', '\1') || ' ' || uom
            WHEN packs = 0 THEN regexp_replace(rest::VARCHAR, '\.?0*$', '') || ' ' || called[2]
            WHEN rest = 0 OR per_pack = 1000 THEN packs || ' ' || called[1]
            ELSE packs || ' ' || called[1] || ' - ' || regexp_replace(rest::VARCHAR, '\.?0*$', '')
                || ' ' || called[2] END AS qty_text
        FROM split)"""
