"""Resolve the owning company of hardware items and servers, and map metered resources to those owners."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from rackledger.functions.text import fold
from rackledger.operators.relational import (
    lookup_enrich,
    lookup_join,
    add_coalesced_column,
    require_columns_absent,
    union_by_name,
)
from rackledger.operators.skew import skew_join


@dataclass(frozen=True)
class SharedHosting:
    """Criteria that identify servers a provider hosts on behalf of a client company."""

    environment: str
    company_id: str


DEFAULT_HOSTING = SharedHosting(environment="Shared", company_id="co0001")


def is_item_class(*item_classes: str) -> Column:
    """Check whether a configuration item has one of the given classes (`hardware`, `server` or `offering`)."""
    return fold("item_class").isin(*item_classes)


def effective_company(
    servers: DataFrame, hosting: SharedHosting, *, fold_case: bool = True
) -> DataFrame:
    """Add `effective_company`: `user_company` for shared servers (flagged `overridden`), else `display_company`."""
    in_environment = fold("environment", fold_case).eqNullSafe(
        fold(lit(hosting.environment), fold_case)
    )
    is_provider_owned = fold("company", fold_case).eqNullSafe(
        fold(lit(hosting.company_id), fold_case)
    )
    is_shared = in_environment & is_provider_owned
    company = when(is_shared, col("user_company")).otherwise(col("display_company"))
    return servers.withColumns({"overridden": is_shared, "effective_company": company})


def join_hardware_companies(
    config_items: DataFrame, companies: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Left join hardware items to companies on company id, keeping all matches."""
    hardware = config_items.filter(is_item_class("hardware"))
    return lookup_join(
        hardware,
        companies,
        ("company", "sys_id"),
        _company_columns(),
        fold_case=fold_case,
    )


def join_server_companies(
    config_items: DataFrame,
    companies: DataFrame,
    hosting: SharedHosting,
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Left join servers to companies on effective company name, keeping all matches."""
    servers = effective_company(
        config_items.filter(is_item_class("server")), hosting, fold_case=fold_case
    )
    join_keys = ("effective_company", "company_name")
    return lookup_join(
        servers, companies, join_keys, _company_columns(), fold_case=fold_case
    )


def _company_columns() -> list[Column | str]:
    return [
        col("sys_id").alias("company_id"),
        "company_name",
        "company_cluster",
        "company_code",
    ]


def match_resources(
    facts: DataFrame, hardware: DataFrame, servers: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Join facts on `resource_name` to the outputs of `join_hardware_companies` and `join_server_companies`.

    Adds the structs `hardware` and `server`, each with `company_name` and `company_cluster`. A fact appears once per
    combination of its matches. Both lookups are pre-aggregated to one row per name, with at most one entry per
    company, so the facts are scanned and joined once and combinations are exploded only for names that have facts.
    """
    lookups = {"hardware": hardware, "server": servers}
    owner_struct = struct("company_name", "company_cluster", "count")
    owner_dfs = []
    for item_class, items in lookups.items():
        grouped = items.groupBy(
            fold("item_name", fold_case).alias("_resource"),
            "company_name",
            "company_cluster",
        )
        owner_dfs.append(
            grouped.count().select("_resource", owner_struct.alias(item_class))
        )
    owners = (
        union_by_name(*owner_dfs)
        .groupBy("_resource")
        .agg(*[collect_list(name).alias(name) for name in lookups])
    )
    matched = skew_join(
        facts.select("*", fold("resource_name", fold_case).alias("_resource")),
        owners,
        "_resource",
    )
    for item_class in lookups:
        matched = matched.withColumn(item_class, explode_outer(item_class))
        matched = matched.withColumn(
            "_item", explode_outer(sequence(lit(1), f"{item_class}.count"))
        )
    return matched.drop("_resource", "_item")


def map_clients(
    facts: DataFrame,
    config_items: DataFrame,
    companies: DataFrame,
    hosting: SharedHosting,
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Append `client` and `client_cluster` to every fact from the server owner, falling back to the hardware owner.

    The two columns are coalesced independently and may come from different companies. Duplicate item or company
    names cause join fan-out; for totals, use `resolve_resource_owners`, which returns one row per resource.
    """
    client_columns = ("client", "client_cluster")
    require_columns_absent(facts, client_columns)
    # Temporarily rename the non-key fact columns by position to avoid collisions with intermediate columns.
    temp_names = [
        name if name.lower() == "resource_name" else f"fact{i}"
        for i, name in enumerate(facts.columns)
    ]
    hardware = join_hardware_companies(config_items, companies, fold_case=fold_case)
    servers = join_server_companies(
        config_items, companies, hosting, fold_case=fold_case
    )
    matched = match_resources(
        facts.toDF(*temp_names), hardware, servers, fold_case=fold_case
    )
    matched = add_coalesced_column(
        matched, "client", "server.company_name", "hardware.company_name"
    )
    matched = add_coalesced_column(
        matched, "client_cluster", "server.company_cluster", "hardware.company_cluster"
    )
    return matched.drop("hardware", "server").toDF(*facts.columns, *client_columns)


def resolve_resource_owners(
    config_items: DataFrame, companies: DataFrame, hosting: SharedHosting
) -> DataFrame:
    """Return one row per `resource_name` with `client`, `client_cluster` and the hardware and server clients.

    All values are normalized. If several items of a class or several companies match, the highest `sys_id` is used.
    """
    items = effective_company(
        config_items.filter(
            is_item_class("hardware", "server") & isnotnull("item_name")
        ),
        hosting,
    )
    owners = items.groupBy(fold("item_name").alias("resource_name")).agg(
        max_by("company", when(is_item_class("hardware"), col("sys_id"))).alias(
            "hardware"
        ),
        max_by("effective_company", when(is_item_class("server"), col("sys_id"))).alias(
            "server"
        ),
    )
    for item_class, company_key in (("hardware", "sys_id"), ("server", "company_name")):
        columns = [
            fold("company_name").alias(f"{item_class}_client"),
            fold("company_cluster").alias(f"{item_class}_cluster"),
        ]
        owners = lookup_enrich(
            owners, companies, (item_class, company_key), columns, [desc("sys_id")]
        )
    owners = add_coalesced_column(owners, "client", "server_client", "hardware_client")
    owners = add_coalesced_column(
        owners, "client_cluster", "server_cluster", "hardware_cluster"
    )
    return owners.select(
        "resource_name", "hardware_client", "server_client", "client", "client_cluster"
    )
