"""DuckDB SQL equivalent of the query that lists image files by class."""

CLASS_IMAGES = r"""
SELECT path, split_part(path, '/', 1) AS label, split_part(path, '/', 2) AS file_name,
       lower(split_part(path, '.', -1)) AS suffix, octet_length(content) AS n_bytes
FROM image_files
WHERE regexp_full_match(
    path, '(amazon green parrot|gray parrot|macaw|white parrot)/[^/]*\.(?i:jpg|jpeg|png|webp)')
"""
