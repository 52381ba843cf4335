"""Spark SQL version of the client mapping. Catalog views are stored as SQL text, so they cannot use a DataFrame."""

from rackledger.estate.ownership import SharedHosting


def build_client_view_sql(
    readings: str,
    config_items: str,
    companies: str,
    hosting: SharedHosting,
    *,
    fold_case: bool = True,
) -> str:
    """Build a query over the three named tables with the same result and join strategy as `ownership.map_clients`."""

    def normalize(expr: str) -> str:
        return f"lower(rtrim({expr}))" if fold_case else f"rtrim({expr})"

    def equals(column: str, value: str) -> str:
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"{normalize(column)} = " + normalize(f"'{escaped}'")

    def collect_owners(item_class: str) -> str:
        return f"collect_list(struct(company_name, company_cluster, items)) FILTER (WHERE class = '{item_class}')"

    is_shared = f"{equals('environment', hosting.environment)} AND {equals('company', hosting.company_id)}"
    join_key = f"CASE WHEN class = 'hardware' THEN company WHEN {is_shared} THEN user_company ELSE display_company END"
    return f"""
    WITH assets AS (
        SELECT lower(rtrim(item_class)) AS class, {normalize("item_name")} AS resource, {normalize(join_key)} AS sought
        FROM {config_items}
    ), offered AS (
        SELECT stack(2, 'hardware', {normalize("sys_id")}, 'server', {normalize("company_name")}) AS (class, sought),
               company_name, company_cluster
        FROM {companies}
    ), counted AS (
        SELECT resource, class, company_name, company_cluster, count(*) AS items
        FROM assets LEFT JOIN offered USING (class, sought) WHERE class IN ('hardware', 'server') GROUP BY ALL
    ), owners AS (
        SELECT resource, {collect_owners("hardware")} AS hardware, {collect_owners("server")} AS server FROM counted GROUP BY resource
    )
    SELECT r.*, coalesce(s.owner.company_name, h.owner.company_name) AS client,
           coalesce(s.owner.company_cluster, h.owner.company_cluster) AS client_cluster
    FROM {readings} r
    LEFT JOIN owners o
           ON {normalize("r.resource_name")} = o.resource AND xxhash64({normalize("r.resource_name")}) = xxhash64(o.resource)
    LATERAL VIEW OUTER explode(o.hardware) h AS owner
    LATERAL VIEW OUTER explode(sequence(1, h.owner.items)) each_hardware_item
    LATERAL VIEW OUTER explode(o.server) s AS owner
    LATERAL VIEW OUTER explode(sequence(1, s.owner.items)) each_server_item
    """
