"""DuckDB reference queries for the JSON-based catalogue reports.

HTML-based reports are not covered because SQL cannot parse HTML the way a browser does.
"""

_JSON_TYPES = {
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_field_sql(json_expr: str, field_path: str, sql_type: str) -> str:
    type_check = (
        f"json_type({json_expr}, '$.{field_path}') IN ({_JSON_TYPES[sql_type]})"
    )
    return f"CASE WHEN {type_check} THEN try_cast(json_extract_string({json_expr}, '$.{field_path}') AS {sql_type}) END"


def _attribute_columns_sql(**column_types: str) -> str:
    return ", ".join(
        f"{_json_field_sql('body', f'data.{name}', sql_type)} AS {name}"
        for name, sql_type in column_types.items()
    )


CATEGORY_URLS = f"""
WITH roots AS (
    SELECT tree_id, root, {_json_field_sql("root", "catid", "BIGINT")} AS root_id,
           'https://market.example/' || replace({_json_field_sql("root", "name", "VARCHAR")}, ' ', '-') || '-cat.' || root_id
               AS url
    FROM (
        SELECT tree_id, unnest(json_extract(if(json_valid(body), body, NULL), '$.data.category_list[*]')) AS root
        FROM category_trees
    ) WHERE url IS NOT NULL
), children AS (
    SELECT tree_id, root_id, url, {_json_field_sql("child", "catid", "BIGINT")} AS child_id
    FROM (SELECT *, unnest(json_extract(root, '$.children[*]')) AS child FROM roots) WHERE child_id IS NOT NULL
)
SELECT tree_id, root_id, child_id, page_no::INT AS page_no, url || '.' || child_id || '?page=' || page_no AS url
FROM children, range(5) pages(page_no)
UNION ALL
SELECT tree_id, root_id, NULL, NULL, url FROM roots
"""

_SHOP_COLUMNS = _attribute_columns_sql(
    is_verified="BOOLEAN",
    is_preferred_plus_seller="BOOLEAN",
    shop_location="VARCHAR",
    item_count="BIGINT",
    response_rate="BIGINT",
    response_time="BIGINT",
    follower_count="BIGINT",
    rating_star="DOUBLE",
    rating_bad="BIGINT",
    rating_good="BIGINT",
    rating_normal="BIGINT",
)

SHOP_ATTRIBUTES = f"""
SELECT fetch_id, shop_id, fetched_at, {_SHOP_COLUMNS}
FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM shop_responses)
WHERE json_type(body, '$.data') = 'OBJECT'
"""
