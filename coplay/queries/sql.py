"""DuckDB subqueries and CTEs used to build the ``*_SQL`` reference queries.

They follow the definitions as literally as possible, self-joins included, so that they share no
optimizations with the Spark code that they validate.
"""

from __future__ import annotations


def top_ten_per_group(
    query: str, order_by: str, partition_by: str = "driver_item_id"
) -> str:
    """Build SQL for the top ten rows of ``query`` per group, with a ``rank`` column."""
    return f"""
        SELECT *, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS rank
        FROM ({query}) QUALIFY rank <= 10"""


def pair_counts(plays: str) -> str:
    """Build SQL that counts item pairs by self-joining on user, skipping pairs whose second play count is null."""
    return f"""
        SELECT a.item_id AS driver_item_id, b.item_id AS also_item_id, count(*) AS co_count
        FROM {plays} a JOIN {plays} b USING (user_id)
        WHERE a.item_id <> b.item_id AND b.play_count IS NOT NULL GROUP BY ALL"""


def cf_lists(plays: str) -> str:
    """Build SQL for the CF top-ten lists of a plays table."""
    return top_ten_per_group(pair_counts(plays), "co_count DESC, also_item_id")


def shared_user_lists(query: str) -> str:
    """Build SQL for the CF top-ten lists of deduplicated ``user_id, item_id`` rows, so each user counts once."""
    return cf_lists(
        f"(SELECT DISTINCT user_id, item_id, 1 AS play_count FROM ({query}))"
    )


def halves(holdout: str) -> str:
    """Build SQL that orders each user's distinct items by a seeded hash and splits them into seeds and targets."""
    return f"""
        SELECT *, CASE WHEN 2 * position <= n_items THEN 'seed' ELSE 'target' END AS half
        FROM (SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_items, max(play_count) AS play_count,
                     CAST(row_number() OVER (PARTITION BY user_id
                          ORDER BY md5('42:' || user_id || ':' || item_id), item_id) AS INT) AS position
              FROM {holdout} WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id)"""


def labelled(top_k_sql: str) -> str:
    """Build SQL that joins each seed to its recommendations and counts matching targets as ``hits``."""
    return f"""
        SELECT s.user_id, l.*,
               (SELECT count(*) FROM targets t WHERE t.user_id = s.user_id AND t.item_id = l.also_item_id) AS hits
        FROM seeds s JOIN ({top_k_sql}) l ON l.driver_item_id = s.item_id"""


def evaluation_metrics(labelled_sql: str) -> str:
    """Build SQL that aggregates labelled recommendations into one row of evaluation metrics."""
    return f"""
        SELECT labelled_rows, recommended, hit_pairs, n_targets AS targets,
               hit_rows / nullif(labelled_rows, 0) AS row_precision,
               hit_pairs / nullif(recommended, 0) AS "precision",
               hit_pairs / nullif(n_targets, 0) AS recall,
               2 * hit_pairs / nullif(recommended + n_targets, 0) AS f1,
               hit_users / nullif((SELECT count(DISTINCT user_id) FROM targets), 0) AS user_hit_rate,
               covered / nullif((SELECT count(*) FROM seeds), 0) AS seed_coverage
        FROM (SELECT count(*) AS labelled_rows, count(*) FILTER (hits > 0) AS hit_rows,
                     count(DISTINCT (user_id, also_item_id)) AS recommended,
                     count(DISTINCT (user_id, also_item_id)) FILTER (hits > 0) AS hit_pairs,
                     count(DISTINCT user_id) FILTER (hits > 0) AS hit_users,
                     count(DISTINCT (user_id, driver_item_id)) AS covered,
                     (SELECT count(*) FROM targets) AS n_targets
              FROM ({labelled_sql}))"""


def threshold(row_count_expr: str, factor: float = 0.1) -> str:
    """Build the SQL expression for the NB threshold of a row count."""
    return f"CAST(CAST({row_count_expr} AS FLOAT) * CAST({factor} AS DOUBLE) AS FLOAT)"


def nb_lists(factor: float = 0.1) -> str:
    """Build SQL for the NB top-ten lists of the training set."""
    filtered_sql = f"""SELECT driver_item_id, also_item_id, co_count, adjust_p FROM scored
               WHERE CAST(co_count AS FLOAT) > {threshold("row_count", factor)}"""
    return top_ten_per_group(filtered_sql, "adjust_p DESC NULLS LAST, also_item_id")


def rules(min_support: str = "0.00001", min_confidence: str = "0.2") -> str:
    """Build SQL for the training set's pairwise rules. Thresholds are decimal literals, so they compare exactly."""
    return f"""
        SELECT a AS antecedent, b AS consequent, c / total AS support, c / n_a AS confidence,
               (c / n_a) / (n_b / total) AS lift
        FROM basket_pairs WHERE c >= {min_support} * total AND c >= {min_confidence} * n_a"""


def ar_lists(rules_sql: str) -> str:
    """Build SQL for the AR top-ten lists of the given rules, ranked by confidence."""
    neighbors_sql = f"""SELECT antecedent AS driver_item_id, consequent AS also_item_id,
                           CAST(confidence AS FLOAT) AS confidence FROM ({rules_sql})"""
    return top_ten_per_group(
        neighbors_sql, "confidence DESC NULLS LAST, also_item_id NULLS LAST"
    )


def _parse_quoted_fields(table: str, num_fields: int) -> str:
    field_pattern = """("(?:[^"]|"")*"|[^"\\t][^\\t]*|)"""
    line_pattern = "^" + "\\t".join([field_pattern] * num_fields) + "$"
    raw_cols = ", ".join(
        f"regexp_extract(raw_line, '{line_pattern}', {n}) AS r{n}"
        for n in range(1, num_fields + 1)
    )
    unquoted_cols = ", ".join(
        f"""nullif(CASE WHEN r{n} LIKE '"%' THEN replace(r{n}[2:-2], '""', '"') ELSE r{n} END, '') AS f{n}"""
        for n in range(1, num_fields + 1)
    )
    return f"SELECT *, {unquoted_cols} FROM (SELECT *, regexp_matches(raw_line, '{line_pattern}') AS whole, {raw_cols} FROM {table})"


def _parse_fields_permissive(table: str, sep: str, num_fields: int) -> str:
    fields = ", ".join(
        f"nullif(nullif(split_part(raw_line, {sep}, {n}), ''), '\\N') AS f{n}"
        for n in range(1, num_fields + 1)
    )
    return (
        f"SELECT {fields} FROM {table} WHERE NOT regexp_full_match(raw_line, '[ \\t]*')"
    )


def _try_cast_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def _try_cast_float(expr: str) -> str:
    float_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{float_pattern}') THEN TRY_CAST({expr} AS FLOAT) END"


def scanned_plays(lines_table: str, sep: str) -> str:
    """Build SQL that parses the non-blank lines of play files, with nulls for missing or malformed fields."""
    return f"""
        SELECT f1 AS user_id, f2 AS item_id, {_try_cast_int("f3")} AS play_count FROM ({_parse_fields_permissive(lines_table, sep, 3)})"""


DELIVERY_CTES = f"""
    checked_plays AS (
        SELECT line_id, file_name, raw_line, f1 AS user_id, f2 AS item_id, {_try_cast_int("f3")} AS play_count,
               CASE WHEN NOT whole OR (f3 IS NOT NULL AND {_try_cast_int("f3")} IS NULL) THEN 'malformed'
                    WHEN length(f1) > 50 OR length(f2) > 20 THEN 'too_long' END AS reason
        FROM ({_parse_quoted_fields("triplet_lines", 3)})),
    checked_songs AS (
        SELECT line_id, file_name, raw_line, f1 AS item_id, f2 AS title, f3 AS artist_name, f4 AS release_date,
               CASE WHEN NOT whole THEN 'malformed' WHEN length(f1) > 20 THEN 'too_long' END AS reason
        FROM ({_parse_quoted_fields("catalog_lines", 4)})),
    delivered AS (SELECT user_id, item_id, play_count FROM checked_plays WHERE reason IS NULL),
    all_plays AS (FROM play_triplets UNION ALL FROM delivered),
    scanned_plays AS ({scanned_plays("triplet_lines", "chr(9)")}),
    imported_rules AS (
        SELECT f1 AS antecedent, f2 AS consequent,
               {_try_cast_float("f3")} AS support, {_try_cast_float("f4")} AS confidence, {_try_cast_float("f5")} AS lift
        FROM ({_parse_fields_permissive("rule_lines", "','", 5)}))"""

ARTIST_CTES = """
    artists AS (
        SELECT item_id, min(lower(trim(artist_name, ' '))) AS artist FROM song_catalog
        WHERE item_id IS NOT NULL AND trim(artist_name, ' ') <> '' GROUP BY item_id)"""

# CTEs for the models and their intermediate statistics. They require a relation named training.
MODEL_CTES = f"""
    pairs AS ({pair_counts("training")}),
    items AS (
        SELECT item_id, count(DISTINCT user_id) AS item_users, count(play_count) AS row_count
        FROM training GROUP BY ALL),
    scored AS (
        SELECT driver_item_id, also_item_id, co_count, b.item_users, total_users, a.row_count,
               {threshold("a.row_count")} AS threshold, co_count / b.item_users AS p_y,
               (total_users - co_count) / total_users AS p_n, p_y / nullif(p_n, 0) AS adjust_p
        FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM training) AS total_users FROM pairs)
        JOIN items a ON a.item_id = driver_item_id JOIN items b ON b.item_id = also_item_id),
    kept AS (FROM scored WHERE CAST(co_count AS FLOAT) > threshold),
    baskets AS (SELECT DISTINCT user_id, item_id FROM training WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
    basket_pairs AS (
        SELECT p.*, x.item_users AS n_a, y.item_users AS n_b, (SELECT count(DISTINCT user_id) FROM baskets) AS total
        FROM (SELECT x.item_id AS a, y.item_id AS b, count(*) AS c FROM baskets x JOIN baskets y USING (user_id)
              WHERE x.item_id <> y.item_id GROUP BY ALL) p
        JOIN items x ON x.item_id = a JOIN items y ON y.item_id = b),
    cf AS ({top_ten_per_group("FROM pairs", "co_count DESC, also_item_id")}),
    nb AS ({nb_lists()}),
    ar AS ({ar_lists(rules())}),
    entries AS (
        SELECT 'cf' AS model, driver_item_id, also_item_id, CAST(co_count AS DOUBLE) AS score, rank FROM cf
        UNION ALL SELECT 'nb', driver_item_id, also_item_id, adjust_p, rank FROM nb
        UNION ALL SELECT 'ar', driver_item_id, also_item_id, confidence, rank FROM ar)"""


def sample_holdout_users_sql(plays: str) -> str:
    """Build SQL that samples 0.1% of the users in ``plays``, capped at 1,000, and lowercases their ids."""
    return f"""
        SELECT lower(drawn) AS user_id
        FROM (SELECT DISTINCT user_id AS drawn, md5('42:' || user_id) AS h FROM {plays})
        WHERE CAST('0x' || h[:8] AS BIGINT) < 0.001 * 4294967296 ORDER BY h, drawn LIMIT 1000"""


def trial(plays: str, holdout_users_sql: str = "FROM holdout_users") -> str:
    """Build a ``WITH`` clause that trains the models without the holdout users and labels their recommendations."""
    return f"""
        WITH {DELIVERY_CTES},
        panel AS ({holdout_users_sql}),
        training AS (FROM {plays} ANTI JOIN panel USING (user_id)),
        holdout AS (FROM {plays} SEMI JOIN panel USING (user_id)),
        halves AS ({halves("holdout")}),
        seeds AS (SELECT * EXCLUDE (half) FROM halves WHERE half = 'seed'),
        targets AS (SELECT * EXCLUDE (half) FROM halves WHERE half = 'target'),
        {MODEL_CTES},
        models AS (SELECT unnest(['cf', 'nb', 'ar']) AS model),
        labels AS ({labelled("FROM entries")}),
        offers AS (SELECT model, user_id, also_item_id AS item_id, max(hits) AS hits FROM labels GROUP BY ALL)"""


WITH_DELIVERIES = f"WITH {DELIVERY_CTES}"
WITH_MODELS = f"WITH RECURSIVE {DELIVERY_CTES}, {ARTIST_CTES}, training AS (FROM play_triplets), {MODEL_CTES}"
WITH_TRIAL = trial("play_triplets")
