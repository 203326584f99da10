"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the stored tables, registered as
views under their table names. The pair queries compute exact Jaccard
distances by brute force over shared shingles (quadratic in common
shingles, so only for checking small scales); the Spark jobs must return
the same rows.
"""

from __future__ import annotations


def _exact_pairs_cte(table: str, id_col: str, fields: list[str], n: int = 2, cleanup: str = "word") -> str:
    """CTEs ``texts(id, t)``, ``sh(id, g)`` and ``pairs(id_a, id_b, d)``
    (``id_a < id_b``) for records of ``table`` at Jaccard distance < 0.1."""
    joined = f"concat_ws('', {', '.join(fields)})"
    if cleanup == "word":
        text = f"lower(regexp_replace({joined}, '[^A-Za-z0-9_]', '', 'g'))"
    else:
        deleted = f"lower(regexp_replace({joined}, '[sW]', '', 'g'))"
        text = f"regexp_replace(regexp_replace({deleted}, '\\s+$', ''), '\\s', ' ', 'g')"
    return f"""
recs AS (SELECT DISTINCT {id_col}, {', '.join(fields)} FROM {table}),
texts AS (SELECT {id_col} AS id, {text} AS t FROM recs),
sh AS (
    SELECT DISTINCT id, substr(t, i::INTEGER, {n}) AS g
    FROM texts, range(1, length(t) - {n - 2}) AS r(i)
),
sizes AS (SELECT id, count(*) AS n FROM sh GROUP BY id),
shn AS (SELECT sh.id, sh.g, sizes.n FROM sh JOIN sizes USING (id)),
common AS (
    SELECT a.id AS id_a, b.id AS id_b, a.n AS na, b.n AS nb, count(*) AS i
    FROM shn a JOIN shn b
      ON a.g = b.g AND a.id < b.id
     AND 1 - least(a.n, b.n)::DOUBLE / greatest(a.n, b.n)::DOUBLE < 0.1
    GROUP BY ALL
),
pairs AS (
    SELECT id_a, id_b, 1 - i::DOUBLE / (na + nb - i)::DOUBLE AS d
    FROM common
    WHERE 1 - i::DOUBLE / (na + nb - i)::DOUBLE < 0.1
)"""


CONTACT_FIELDS = ["client_name", "address", "email", "phone_number"]
CONTACT_PAIRS = _exact_pairs_cte("contacts", "client_id", CONTACT_FIELDS)

# Every ordered pair of distinct contacts at distance < 0.1.
DUPLICATE_PAIRS_SQL = f"""WITH {CONTACT_PAIRS}
SELECT id_a, id_b, d AS text_distance FROM pairs
UNION ALL
SELECT id_b AS id_a, id_a AS id_b, d AS text_distance FROM pairs"""

# The same under the cleanup that deletes only 's' and 'W'.
COMPAT_MODE_PAIRS_SQL = f"""WITH {_exact_pairs_cte("contacts", "client_id", CONTACT_FIELDS, cleanup="compat")}
SELECT id_a, id_b, d AS text_distance FROM pairs
UNION ALL
SELECT id_b AS id_a, id_a AS id_b, d AS text_distance FROM pairs"""

# Unordered near-duplicate parts by name, brand and type.
PART_CATALOG_DEDUP_SQL = f"""WITH {_exact_pairs_cte("part", "p_partkey", ["p_name", "p_brand", "p_type"])}
SELECT id_a, id_b, d AS text_distance FROM pairs"""

# Unordered near-duplicate documents over five-character shingles.
DOCUMENT_NEAR_DUPLICATES_SQL = f"""WITH {_exact_pairs_cte("documents", "doc_id", ["text"], n=5)}
SELECT id_a, id_b, d AS text_distance FROM pairs"""


def _components_cte(pairs: str = "pairs") -> str:
    """CTE ``comp(id, min_id)``: connected components of ``pairs``."""
    return f"""
edges AS (SELECT id_a AS s, id_b AS t FROM {pairs} UNION SELECT id_b, id_a FROM {pairs}),
reach(id, r) AS (
    SELECT s, s FROM edges
    UNION
    SELECT reach.id, edges.t FROM reach JOIN edges ON reach.r = edges.s
),
comp AS (SELECT id, min(r) AS min_id FROM reach GROUP BY id)"""


# Clusters of matched contacts labelled by their smallest client_id.
DUPLICATE_CLUSTERS_SQL = f"""WITH RECURSIVE {CONTACT_PAIRS}, {_components_cte()}
SELECT id AS client_id, min_id AS component, min_id FROM comp"""

# Number of clusters, clustered contacts and the largest cluster.
CLUSTER_COUNT_SQL = f"""WITH RECURSIVE {CONTACT_PAIRS}, {_components_cte()},
cluster_sizes AS (SELECT min_id, count(*) AS size FROM comp GROUP BY min_id)
SELECT count(*)::BIGINT AS clusters, coalesce(sum(size), 0)::BIGINT AS members,
       coalesce(max(size), 0)::BIGINT AS largest
FROM cluster_sizes"""

# Part clusters with their smallest key and size.
PART_CATALOG_CLUSTERS_SQL = f"""WITH RECURSIVE {_exact_pairs_cte("part", "p_partkey", ["p_name", "p_brand", "p_type"])},
{_components_cte()},
cluster_sizes AS (SELECT min_id, count(*) AS size FROM comp GROUP BY min_id)
SELECT id AS p_partkey, comp.min_id, size::BIGINT AS size FROM comp JOIN cluster_sizes USING (min_id)"""

# Customer clusters with size and the distance to the closest direct match.
CUSTOMER_NAME_DEDUP_SQL = f"""WITH RECURSIVE {_exact_pairs_cte("customer", "c_custkey", ["c_name", "c_mktsegment"])},
{_components_cte()},
cluster_sizes AS (SELECT min_id, count(*) AS size FROM comp GROUP BY min_id),
near AS (
    SELECT id, min(d) AS nearest FROM (
        SELECT id_a AS id, d FROM pairs UNION ALL SELECT id_b AS id, d FROM pairs
    ) GROUP BY id
)
SELECT comp.id AS c_custkey, comp.min_id, size::BIGINT AS size, nearest
FROM comp JOIN cluster_sizes USING (min_id) JOIN near USING (id)"""

# Precision and recall of the exact pairs against duplicate_id.
MATCH_PRECISION_RECALL_SQL = f"""WITH {CONTACT_PAIRS},
truth AS (SELECT DISTINCT client_id, duplicate_id FROM contacts),
found AS (
    SELECT count(*)::BIGINT AS found_pairs,
           count(*) FILTER (WHERE ta.duplicate_id = tb.duplicate_id)::BIGINT AS true_found
    FROM pairs JOIN truth ta ON ta.client_id = id_a JOIN truth tb ON tb.client_id = id_b
),
groups AS (SELECT duplicate_id, count(*) AS m FROM truth GROUP BY duplicate_id),
total AS (SELECT coalesce(sum(m * (m - 1) / 2), 0)::BIGINT AS true_pairs FROM groups),
scored AS (
    SELECT true_pairs, found_pairs, true_found,
           CASE WHEN found_pairs > 0 THEN true_found::DOUBLE / found_pairs END AS p,
           CASE WHEN true_pairs > 0 THEN true_found::DOUBLE / true_pairs END AS r
    FROM found, total
)
SELECT true_pairs, found_pairs, true_found, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS f1
FROM scored"""

# Records sharing an identical normalized match text.
IDENTICAL_TEXT_GROUPS_SQL = """WITH recs AS (
    SELECT DISTINCT client_id, client_name, address, email, phone_number FROM contacts
),
texts AS (
    SELECT client_id,
           lower(regexp_replace(concat_ws('', client_name, address, email, phone_number),
                                '[^A-Za-z0-9_]', '', 'g')) AS match_text
    FROM recs
)
SELECT min(client_id) AS min_id, count(*)::BIGINT AS members, match_text
FROM texts WHERE length(match_text) >= 2
GROUP BY match_text HAVING count(*) >= 2"""

# client_ids delivered more than once and their distinct variants.
EXACT_DUPLICATE_ROWS_SQL = """WITH deliveries AS (
    SELECT client_id, count(*) AS deliveries FROM contacts GROUP BY client_id HAVING count(*) > 1
),
variants AS (
    SELECT client_id, count(*) AS variants FROM (SELECT DISTINCT * FROM contacts) GROUP BY client_id
)
SELECT client_id, deliveries::BIGINT AS deliveries, variants::BIGINT AS variants
FROM deliveries JOIN variants USING (client_id)"""

# Missing, blank and padded values per channel and field.
NULL_PROFILE_SQL = """WITH recs AS (SELECT DISTINCT * FROM contacts),
long AS (
    SELECT source, 'client_name' AS field, client_name AS v FROM recs
    UNION ALL SELECT source, 'address', address FROM recs
    UNION ALL SELECT source, 'email', email FROM recs
    UNION ALL SELECT source, 'phone_number', phone_number FROM recs
)
SELECT source, field, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(v, '^\\s*$'))::BIGINT AS blanks,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_matches(v, '^\\s*$')
                        AND regexp_matches(v, '^\\s|\\s$'))::BIGINT AS padded
FROM long GROUP BY source, field"""

# Rows and distinct clients per channel and UTC arrival day.
CONTACTS_BY_SOURCE_DAILY_SQL = """SELECT source, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*)::BIGINT AS rows, count(DISTINCT client_id)::BIGINT AS distinct_clients
FROM contacts GROUP BY ALL"""

# Declared versus delivered rows per delivery file.
BATCH_MANIFEST_CHECK_SQL = """WITH delivered AS (
    SELECT batch_id, count(*) AS n, min(source) AS row_source FROM contacts GROUP BY batch_id
)
SELECT coalesce(b.batch_id, d.batch_id) AS batch_id,
       coalesce(b.source, d.row_source) AS source,
       b.declared_rows::BIGINT AS declared_rows,
       coalesce(d.n, 0)::BIGINT AS delivered_rows,
       CASE WHEN b.batch_id IS NULL THEN 'unlisted'
            WHEN coalesce(d.n, 0) = 0 THEN 'empty'
            WHEN d.n = b.declared_rows THEN 'ok'
            ELSE 'mismatch' END AS status
FROM contact_batches b FULL OUTER JOIN delivered d ON b.batch_id = d.batch_id"""

# Clients with two or more distinct events at one instant.
CHANGE_FEED_TIES_SQL = """SELECT client_id, changed_at, count(DISTINCT change_id)::BIGINT AS events,
       max(change_id) AS winner_change_id
FROM contact_changes GROUP BY client_id, changed_at
HAVING count(DISTINCT change_id) >= 2"""

# Each client's current record after the change feed.
CONTACTS_UPSERT_SQL = """WITH events AS (SELECT DISTINCT * FROM contact_changes),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM events
),
last AS (SELECT * FROM ranked WHERE rn = 1),
current AS (SELECT DISTINCT client_id, client_name, address, email, phone_number FROM contacts)
SELECT coalesce(c.client_id, l.client_id) AS client_id,
       CASE WHEN l.client_id IS NULL THEN c.client_name ELSE l.client_name END AS client_name,
       CASE WHEN l.client_id IS NULL THEN c.address ELSE l.address END AS address,
       CASE WHEN l.client_id IS NULL THEN c.email ELSE l.email END AS email,
       CASE WHEN l.client_id IS NULL THEN c.phone_number ELSE l.phone_number END AS phone_number,
       l.change_id AS last_change_id
FROM current c FULL OUTER JOIN last l ON c.client_id = l.client_id
WHERE l.op IS NULL OR l.op <> 'D'"""

# Arrival delay per channel.
LATE_ARRIVALS_SQL = """WITH recs AS (SELECT DISTINCT client_id, source, created_at, received_at FROM contacts),
d AS (SELECT source, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay FROM recs)
SELECT source, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE delay >= 86400)::BIGINT AS late,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS early,
       floor(max(delay))::BIGINT AS max_delay_s
FROM d GROUP BY source"""


ORACLES = {
    "duplicate_pairs": DUPLICATE_PAIRS_SQL,
    "compat_mode_pairs": COMPAT_MODE_PAIRS_SQL,
    "part_catalog_dedup": PART_CATALOG_DEDUP_SQL,
    "document_near_duplicates": DOCUMENT_NEAR_DUPLICATES_SQL,
    "duplicate_clusters": DUPLICATE_CLUSTERS_SQL,
    "cluster_count": CLUSTER_COUNT_SQL,
    "part_catalog_clusters": PART_CATALOG_CLUSTERS_SQL,
    "customer_name_dedup": CUSTOMER_NAME_DEDUP_SQL,
    "identical_text_groups": IDENTICAL_TEXT_GROUPS_SQL,
    "batch_manifest_check": BATCH_MANIFEST_CHECK_SQL,
    "change_feed_ties": CHANGE_FEED_TIES_SQL,
    "contacts_upsert": CONTACTS_UPSERT_SQL,
}
