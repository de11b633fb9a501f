"""Common table expressions for the ``*_SQL`` constants in this package.

Those constants state in plain DuckDB SQL what each query returns, with no regard for cost. The
jobs never run them; the tests compare the two.
"""

VALID_RATINGS_CTE = """used AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
)"""

STAR_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
stars AS (SELECT * FROM used WHERE rating BETWEEN 0.5 AND 5)"""

USER_ITEM_PAIRS_CTE = """links AS (SELECT DISTINCT user_id, item_id FROM used),
everyone AS (SELECT count(DISTINCT user_id) AS n_all FROM links),
audience AS (SELECT item_id, count(*) AS n_users FROM links GROUP BY ALL),
overlap AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both,
           x.n_users AS n_a, y.n_users AS n_b
    FROM links a JOIN links b USING (user_id)
    JOIN audience x ON x.item_id = a.item_id JOIN audience y ON y.item_id = b.item_id
    GROUP BY ALL
)"""

NEIGHBORS_CTE = """neighbors AS (
    SELECT *, (row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b))::INT AS place
    FROM matrix WHERE item_a <> item_b
)"""

IS_HOLDOUT = "coalesce(rated_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00', false)"

VALID_CHANGES_CTE = """valid AS (
    SELECT DISTINCT * FROM rating_changes
    WHERE item_id IS NOT NULL AND (op = 'delete' OR (op = 'put' AND isfinite(rating)))
)"""

IS_LATEST_RATING = """row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC
) = 1"""

IS_LATEST_CHANGE = """row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC
) = 1"""


def build_matrix_cte(rows: str, name: str = "matrix", group: str = "user_id") -> str:
    """The co-occurrence matrix of ``rows``."""
    return f"""{name} AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
    FROM {rows} a JOIN {rows} b USING ({group}) GROUP BY ALL
)"""


def build_scores_cte(
    rows: str, cells: str = "matrix", full_matrix: str = "matrix"
) -> str:
    """``totals``, ``terms``, ``scores`` and the ranked ``candidates`` of ``rows``."""
    return f"""totals AS (
    SELECT item_a AS item_id, sum(n)::BIGINT AS total FROM {full_matrix} GROUP BY ALL
),
terms AS (
    SELECT r.user_id, r.item_id AS source_id, c.item_b AS item_id, r.rating * c.n AS product,
           t.total, printf('%.2f', r.rating * c.n / t.total)::DECIMAL(30, 2) AS rounded_term
    FROM {rows} r JOIN {cells} c ON c.item_a = r.item_id JOIN totals t ON t.item_id = c.item_b
    WHERE t.total <> 0
),
scores AS (
    SELECT user_id, item_id, sum(product) / max(total) AS score,
           sum(rounded_term)::DOUBLE AS rounded
    FROM terms GROUP BY ALL
),
candidates AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank
    FROM scores ANTI JOIN {rows} USING (user_id, item_id)
)"""


def build_model_cte(rows: str) -> str:
    """The matrix of ``rows`` and their scores."""
    return f"{build_matrix_cte(rows)},\n{build_scores_cte(rows)}"


MODEL_CTE = f"{VALID_RATINGS_CTE},\n{build_model_cte('used')}"


def trim_sql(text: str) -> str:
    """A text without its padding."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer_sql(field: str) -> str:
    return f"try_cast(regexp_extract({trim_sql(field)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _parse_decimal_sql(field: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"try_cast(regexp_extract({trim_sql(field)}, '{pattern}') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _split_fields_sql(table: str, separator: str) -> str:
    return (
        f"(SELECT *, string_split({trim_sql('line')}, {separator}) AS f FROM {table})"
    )


RATING_LINES_CTE = f"""rating_fields AS (
    SELECT *, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS item_id,
           {_parse_decimal_sql("f[3]")} AS rating
    FROM {_split_fields_sql("rating_lines", "','")}
),
rated AS (
    SELECT line_id, user_id, item_id, rating FROM rating_fields
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
)"""

TITLE_LINES_CTE = f"""titles AS (
    SELECT * FROM (
        SELECT {_parse_integer_sql("f[1]")} AS item_id, {trim_sql("array_to_string(f[2:], ',')")} AS title,
               line_id, file_name
        FROM {_split_fields_sql("title_lines", "','")}
    )
    WHERE item_id IS NOT NULL AND title <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
)"""

HISTORY_LINES_CTE = f"""entries AS (
    SELECT * FROM (
        SELECT line_id, entry_no::INT AS entry_no, {_parse_integer_sql("f[1]")} AS user_id,
               {_parse_integer_sql("split_part(entry, ':', 1)")} AS item_id,
               {_parse_decimal_sql("split_part(entry, ':', 2)")} AS rating
        FROM {_split_fields_sql("history_lines", "chr(9)")},
             unnest(string_split(f[2], ',')) WITH ORDINALITY AS listed(entry, entry_no)
    )
    QUALIFY bool_and(user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
        OVER (PARTITION BY line_id)
)"""

MATRIX_LINES_CTE = f"""saved AS (
    SELECT {_parse_integer_sql("split_part(f[1], ':', 1)")} AS item_a,
           {_parse_integer_sql("split_part(f[1], ':', 2)")} AS item_b, {_parse_integer_sql("f[2]")} AS n
    FROM {_split_fields_sql("matrix_lines", "chr(9)")}
    WHERE item_a IS NOT NULL AND item_b IS NOT NULL AND n IS NOT NULL
)"""

SCORE_LINES_CTE = f"""saved_scores AS (
    SELECT line_id, {_parse_integer_sql("f[1]")} AS user_id,
           {_parse_integer_sql("split_part(f[2], ':', 1)")} AS item_id,
           {_parse_decimal_sql("split_part(f[2], ':', 2)")} AS score
    FROM {_split_fields_sql("score_lines", "chr(9)")}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND score IS NOT NULL
)"""

HISTORY_AGG_EXPR = "string_agg(item_id || ':' || rating, ',' ORDER BY item_id, rating)"


def build_iteration_ctes(step: str, times: int) -> str:
    """``state1`` and onwards, each made by ``step`` from the ``{previous}`` one."""
    return ",\n".join(
        f"state{i + 1} AS MATERIALIZED ({step.format(previous=f'state{i}')})"
        for i in range(times)
    )
