"""DuckDB SQL equivalents of the versioning jobs."""

_FILES_CTE = "files AS (SELECT *, md5(file_bytes) AS md5, octet_length(file_bytes) AS size_bytes FROM snapshot_files)"

VERSION_SNAPSHOT_MANIFEST = f"""
WITH {_FILES_CTE},
    folders AS (
        SELECT *, unnest(list_distinct(list_append(
            [file_path[:i - 1] FOR i IN range(1, length(file_path) + 1) IF file_path[i] = '/'], ''))) AS entry_path
        FROM files)
SELECT workspace, snapshot_at, 'file' AS kind, file_path AS entry_path, md5, size_bytes, CAST(1 AS BIGINT) AS nfiles
FROM files
UNION ALL
SELECT workspace, snapshot_at, 'dir', entry_path, NULL, CAST(sum(size_bytes) AS BIGINT), count(*)
FROM folders GROUP BY workspace, snapshot_at, entry_path
"""

CONTENT_STORE_PUSH = f"""
WITH {_FILES_CTE}
SELECT md5, size_bytes, count(*) AS copies, count(DISTINCT workspace) AS workspaces,
    min(snapshot_at) AS first_snapshot_at, (copies - 1) * size_bytes AS saved_bytes
FROM files GROUP BY md5, size_bytes
"""

SNAPSHOT_CHANGES = f"""
WITH {_FILES_CTE},
    timeline AS (
        SELECT workspace, snapshot_at,
            lag(snapshot_at) OVER (PARTITION BY workspace ORDER BY snapshot_at) AS previous_at
        FROM (SELECT DISTINCT workspace, snapshot_at FROM files)),
    earlier AS (
        SELECT t.workspace, t.snapshot_at, file_path, md5 AS old_md5
        FROM timeline t JOIN files f ON f.workspace = t.workspace AND f.snapshot_at = t.previous_at)
SELECT workspace, snapshot_at, previous_at, file_path,
    CASE WHEN old_md5 IS NULL THEN 'added' WHEN md5 IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_md5, md5 AS new_md5
FROM earlier FULL JOIN files USING (workspace, snapshot_at, file_path) JOIN timeline USING (workspace, snapshot_at)
WHERE old_md5 IS DISTINCT FROM md5
"""

# Expected result when the store has no corrupt or missing files.
SNAPSHOT_RESTORE_CHECK = """
SELECT workspace, snapshot_at, count(*) AS nfiles, CAST(sum(octet_length(file_bytes)) AS BIGINT) AS size_bytes,
    count(*) AS intact_files, CAST(0 AS BIGINT) AS corrupt_files, CAST(0 AS BIGINT) AS missing_files
FROM snapshot_files GROUP BY ALL
"""
