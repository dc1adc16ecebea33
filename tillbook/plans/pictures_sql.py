"""DuckDB SQL equivalents of the queries in `plans.pictures`."""

from tillbook.plans import sql_parts as sql

_SOLD_PRODUCTS = f"""(
    SELECT *, string_split(product, ' ')[1] AS base_name
    FROM (SELECT DISTINCT label, category, {sql.short_label("label")} AS product FROM pos_lines))"""

_PICTURE_FILES = f"""(
    SELECT *, {sql.folder("path")} AS folder, {sql.file_name("path")} AS file_name,
        lower({sql.file_name("path")}) AS folded
    FROM picture_files)"""

PICTURE_MANIFEST = f"""
    SELECT path, folder, file_name, {sql.stem("file_name")} AS stem,
        substr(file_name, length({sql.stem("file_name")}) + 1) AS extension, 'file:///' || path AS link
    FROM {_PICTURE_FILES}"""

MATCH_PRODUCT_PICTURES = f"""
    WITH hits AS (
        SELECT label, category, path,
            CASE WHEN lower(folder) = lower(category) THEN 1 ELSE 3 END
                + CASE WHEN prefix = product THEN 0 ELSE 1 END AS tier
        FROM (SELECT *, unnest([product, base_name]) AS prefix FROM {_SOLD_PRODUCTS})
        JOIN {_PICTURE_FILES} ON starts_with(folded, lower(prefix))
        WHERE prefix <> ''
        QUALIFY row_number() OVER (PARTITION BY label, category ORDER BY tier, path) = 1)
    SELECT label, category, product, base_name, tier, path
    FROM {_SOLD_PRODUCTS} LEFT JOIN hits USING (label, category) WHERE category IS NOT NULL"""

DRIVE_LINK_INDEX = f"""
    SELECT parent.name AS folder, {sql.stem("child.name")} AS stem, child.file_id, child.url
    FROM {sql.DRIVE_FILES} parent JOIN {sql.DRIVE_FILES} child ON child.parent_id = parent.file_id
    WHERE parent.is_folder AND NOT parent.trashed AND parent.name IN (SELECT category FROM pos_lines)
    QUALIFY row_number() OVER (PARTITION BY folder, stem ORDER BY child.file_id DESC) = 1"""

RESOLVE_PICTURE_LINKS = f"""
    WITH links AS ({DRIVE_LINK_INDEX})
    SELECT label, category, path,
        CASE WHEN path IS NULL THEN 'none' WHEN own.url IS NOT NULL THEN 'variant'
             WHEN base.url IS NOT NULL THEN 'base' ELSE 'local' END AS source,
        CASE WHEN path IS NULL THEN 'no image' ELSE coalesce(own.url, base.url, 'file:///' || path) END AS link
    FROM ({MATCH_PRODUCT_PICTURES})
    LEFT JOIN links own ON own.folder = category AND own.stem = product
    LEFT JOIN links base ON base.folder = category AND base.stem = base_name"""

PLAN_PICTURE_MOVES = f"""
    WITH moves AS (
        SELECT f.path, min(category || '/' || file_name) AS target_path, count(DISTINCT category) AS target_count
        FROM ({MATCH_PRODUCT_PICTURES}) JOIN {_PICTURE_FILES} f ON starts_with(folded, lower(base_name))
        WHERE tier IN (3, 4) AND base_name <> '' GROUP BY f.path)
    SELECT *, lower(target_path) IN (SELECT lower(path) FROM picture_files)
        OR count(*) OVER (PARTITION BY lower(target_path)) > 1 AS blocked
    FROM moves"""

UNUSED_PICTURES = f"""
    SELECT path, size_bytes FROM {_PICTURE_FILES}
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT lower(unnest([product, base_name])) AS prefix FROM {_SOLD_PRODUCTS})
        WHERE prefix <> '' AND starts_with(folded, prefix))"""

# DuckDB's built-in edit distance counts bytes, so check insertion, deletion and substitution explicitly.
NEAR_MISS_PICTURES = f"""
    WITH lacking AS (
        SELECT DISTINCT lower(base_name) AS base_name FROM ({MATCH_PRODUCT_PICTURES})
        WHERE path IS NULL AND base_name <> ''),
    words AS (
        SELECT path, regexp_extract(lower({sql.file_name("path")}), '^[^ .]*') AS word FROM ({UNUSED_PICTURES})),
    near AS (
        SELECT DISTINCT base_name, path
        FROM (SELECT base_name, unnest(range(length(base_name) + 1)) AS kept FROM lacking)
        JOIN words ON word <> base_name AND left(word, kept) = left(base_name, kept) AND (
            substr(word, kept + 2) = substr(base_name, kept + 1)
            OR substr(word, kept + 1) = substr(base_name, kept + 2)
            OR substr(word, kept + 2) = substr(base_name, kept + 2)))
    SELECT base_name, count(path) AS near_count, min(path) AS path
    FROM lacking LEFT JOIN near USING (base_name) GROUP BY base_name"""

DRIVE_SYNC_PLAN = f"""
    WITH here AS (
        SELECT folder, file_name, size_bytes AS local_bytes FROM {_PICTURE_FILES} WHERE len(string_split(path, '/')) = 2),
    there AS (
        SELECT parent.name AS folder, child.name AS file_name, child.file_id, child.size_bytes AS remote_bytes
        FROM {sql.DRIVE_FILES} parent JOIN {sql.DRIVE_FILES} child ON child.parent_id = parent.file_id
        WHERE parent.is_folder AND NOT parent.trashed AND NOT child.is_folder AND NOT child.trashed
            AND parent.name IN (SELECT folder FROM here)
        QUALIFY row_number() OVER (PARTITION BY parent.name, child.name ORDER BY child.file_id DESC) = 1)
    SELECT folder, file_name,
        CASE WHEN file_id IS NULL THEN 'upload' WHEN local_bytes IS NULL THEN 'remote_only'
             ELSE 'differs' END AS action,
        local_bytes, file_id, remote_bytes
    FROM here FULL JOIN there USING (folder, file_name)
    WHERE (local_bytes = remote_bytes) IS NOT TRUE"""

DRIVE_PATHS = f"""
    WITH RECURSIVE walk AS (
        SELECT file_id, file_id AS root_id, 0 AS depth, name AS full_path, trashed AS in_trash
        FROM {sql.DRIVE_FILES} WHERE parent_id IS NULL OR parent_id NOT IN (SELECT file_id FROM drive_files)
        UNION ALL
        SELECT child.file_id, root_id, depth + 1, full_path || '/' || name, in_trash OR trashed
        FROM walk JOIN {sql.DRIVE_FILES} child ON child.parent_id = walk.file_id)
    SELECT file_id, root_id, depth, full_path, in_trash FROM {sql.DRIVE_FILES} LEFT JOIN walk USING (file_id)"""
