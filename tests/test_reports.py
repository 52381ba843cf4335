"""Test the six standard reports against manually computed results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rackledger.estate.enrichment import LOOKUP_COLUMNS
from rackledger.estate.ownership import SharedHosting
from rackledger.estate.projects import CapacityWeights
from rackledger.plans import reports, steps
from tests.support import START, assert_rows, estate

pytestmark = pytest.mark.side_by_side


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_cluster_summary(spark):
    hosts = rows_to_dicts(
        "host_cluster host_name num_cpu manufacturer host_model cpu_num cpu_core",
        ("A", "h1", "2", "Acme Inc.", "RX-200-M5", 2, 8),
        ("A", "h2", "2", "Acme Systems", "RX-300-M5", 2, 8),
        ("a ", "h2", "2", "acme Systems", "RX-300-M5", 2, 8),
        ("A", "h3", "4", "vmware, Inc.", "vmware7,1", 4, 16),
        ("B", "h4", None, "Globex", "Rack 740", None, 8),
        ("Z", "h5", "8", "Acme", "X", 2, 8),
    )
    os_names = [
        "Windows Server",
        "Windows Server",
        "Red Hat Linux",
        "Other Linux",
        "WINDOWS on red hat",
        None,
        None,
    ]
    vms = [
        {"cluster_name": "A", "vm_name": f"v{max(index, 1)}", "os": os}
        for index, os in enumerate(os_names)
    ]
    source = estate(
        spark,
        cluster_info=rows_to_dicts("cluster_name", "A", "B", "C"),
        host_info=hosts,
        vm_info=vms,
    )
    expected = [
        ("A", 6, 2, 6, 5, 2, 2, 1, "Acme", "M5", 2, 8, "Acme-M5-2-8"),
        ("A", 4, 1, 6, 5, 2, 2, 1, None, None, 4, 16, "--4-16"),
        ("B", 0, 1, 0, 0, 0, 0, 0, "Globex", "Rack 740", None, 8, "Globex-Rack 740--8"),
        ("C", 0, 0, 0, 0, 0, 0, 0, None, None, None, None, None),
    ]
    assert_rows(reports.cluster_summary(spark, source), expected)


def test_hba_pivot(spark):
    adapters = rows_to_dicts(
        "host_name device worldwide_name adapter_status",
        ("h1", "vmhba2", "w2", "online"),
        ("H1 ", "vmhba10", "w10", "offline"),
        ("H1", None, None, None),
        ("h2", None, "w0", None),
        ("h3", None, None, None),
    )
    source = estate(spark, host_adapters=adapters)
    pivot_df = reports.hba_pivot(spark, source)
    assert pivot_df.columns[:5] == [
        "host_name",
        "vhba_device_1",
        "vhba_worldwide_name_1",
        "vhba_status_1",
        "vhba_device_2",
    ]
    h1_row = ("H1 ", "vmhba10", "w10", "offline", "vmhba2", "w2", "online")
    h2_row = ("h2", None, "w0", *[None] * 4)
    assert_rows(pivot_df, [h1_row, h2_row])
    assert_rows(
        reports.hba_pivot(spark, source, slots=3),
        [(*h1_row, None, None, None), (*h2_row, None, None, None)],
    )
    with pytest.raises(ValueError, match="2 adapters"):
        reports.hba_pivot(spark, source, slots=1)
    assert reports.hba_pivot(spark, estate(spark, host_adapters=[])).columns == [
        "host_name"
    ]


def test_service_dedup(spark):
    records = rows_to_dicts(
        "server_name app_name service_sys_id",
        ("s1", "a", "sys9"),
        ("s1", "a", "sys10"),
        ("s1", None, "sys3"),
        ("s1", None, None),
        ("s2", "a", "sys5"),
        ("S2 ", "a", "sys6"),
    )
    source = estate(spark, service_records=records)
    columns = ("server_name", "app_name", "service_sys_id")
    expected = [("s1", "a", "sys10"), ("s1", None, None), ("s2", "a", "sys5")]
    assert_rows(reports.service_dedup(spark, source).select(*columns), expected)
    assert_rows(
        reports.service_dedup(spark, source, fold_case=False).select(*columns),
        [*expected, ("S2 ", "a", "sys6")],
    )


@pytest.fixture
def owned_readings(spark):
    items = rows_to_dicts(
        "item_name item_class company environment display_company user_company",
        *[
            (name, "hardware", "c1", None, None, None)
            for name in ("r1", "r2", "r3", "r5")
        ],
        ("r5", "hardware", "c3", None, None, None),
        ("r2", "server", "c1", "dev", "Gamma", "Beta"),
        ("r3", "server", "c1", "prod", "Gamma", "Beta"),
        ("r4", "server", "c1", "prod", "Gamma", "Nobody"),
    )
    companies = rows_to_dicts(
        "sys_id company_name company_cluster",
        ("c1", "Alpha", "z1"),
        ("c2", "Beta", None),
        ("c3", "Gamma", "z3"),
    )
    readings = [{"resource_name": f"r{index}"} for index in range(1, 7)]
    return estate(
        spark, sustainability=readings, config_items=items, companies=companies
    )


def test_client_mapping_is_published_as_view(spark, owned_readings):
    reports.publish_client_mapping(
        spark, owned_readings, SharedHosting("PROD", "c1"), "mapped"
    )
    expected = [
        ("r1", "Alpha", "z1"),
        ("r2", "Gamma", "z3"),
        ("r3", "Beta", "z1"),
        ("r4", None, None),
        ("r5", "Alpha", "z1"),
        ("r5", "Gamma", "z3"),
        ("r6", None, None),
    ]
    assert_rows(
        spark.sql("SELECT resource_name, client, client_cluster FROM mapped"), expected
    )


def test_client_mapping_preserves_extra_columns_and_rejects_name_collisions(
    spark, owned_readings
):
    def map_with_extra_columns(*names):
        readings_df = owned_readings["sustainability"].select(
            *[lit(name).alias(name) for name in names], "*"
        )
        return readings_df, reports.sustainability_mapping(
            spark, owned_readings | {"sustainability": readings_df}
        )

    extra_columns = (
        "company_name",
        "site.code",
        "_route",
        "_match",
        "fact0",
        "_resource",
        "server",
        "hardware",
    )
    readings_df, mapped_df = map_with_extra_columns(*extra_columns)
    assert mapped_df.columns == [*readings_df.columns, "client", "client_cluster"]
    assert mapped_df.first()[: len(extra_columns)] == extra_columns
    with pytest.raises(ValueError, match="client_cluster"):
        map_with_extra_columns("Client_Cluster")


@pytest.fixture
def exports(spark):
    vms = rows_to_dicts(
        "vm_name power_state object_id host_name vm_path cluster_name",
        ("v1", "poweredOff", "o1", None, None, None),
        ("v1", "poweredOn", "o2", "hv1.dc.example", "[ds1] v1/v1.cfg", "a"),
        (" v1", "poweredOff", "o3", "hv2", "v1.cfg", None),
        ("v2", "suspended", "o5", None, None, None),
        ("v2", "poweredOn", "o4", None, None, None),
    )
    return estate(
        spark,
        vm_info=vms,
        vm_details=rows_to_dicts(
            "vm_name detail_kind disk_capacity_mb",
            ("V1", "disk", 10752),
            ("v1", "disk", 1536),
        ),
        datastores=rows_to_dicts(
            "datastore_name address",
            ("ds1", "old"),
            ("DS1 ", "naa.60000000000000001007ffff"),
        ),
        cluster_info=rows_to_dicts(
            "cluster_name billing_function", ("A", "Shared"), (None, "Nobody")
        ),
        server_lifecycle=rows_to_dicts(
            "vm_name support_group", ("v2", "team-a"), ("v2", None)
        ),
    )


def test_vm_enrichment(spark, exports, tmp_path):
    inventory_df = reports.vm_enrichment(spark, exports, str(tmp_path), START)
    columns = (
        "import_date",
        "vm_name",
        "object_id",
        "vm_host",
        "disk_capacity_gb",
        "bay",
        "cluster_billing_function",
    )
    expected = [
        (START, "v1", "o2", "HV1", 10, "1007", "Shared", None),
        (START, "v1", "o3", "HV2", None, None, None, None),
        (START, "v2", "o5", None, None, None, None, None),
    ]
    assert_rows(inventory_df.select(*columns, "server_support_group"), expected)


def test_vm_enrichment_can_cast_lookup_columns_to_string(spark, exports):
    inventory_df = reports.vm_enrichment(spark, exports, as_text=True)
    assert {dtype for name, dtype in inventory_df.dtypes if name in LOOKUP_COLUMNS} == {
        "string"
    }


@pytest.mark.parametrize(
    ("repaired", "message"),
    [("vm_path", "host_name: 'hv2'"), ("host_name", "vm_path: 'v1.cfg'")],
)
def test_strict_vm_enrichment_reports_unparsable_value(
    spark, exports, repaired, message
):
    vm_info_df = exports["vm_info"].withColumn(repaired, lit("[fine].example"))
    with pytest.raises(SparkRuntimeException, match=f"cannot parse {message}"):
        reports.vm_enrichment(spark, exports | {"vm_info": vm_info_df}, strict=True)


def test_project_resource_summary(spark):
    project_vms = rows_to_dicts(
        "project_ref high_availability vm_cpus vm_memory_gb install_status",
        ("a-b-c-P1-01", "0", "2", "4.5", "Installed"),
        ("x-y-z-p1-01", "0", "4", "8", "Installed"),
        ("a-b-c-P1-01", "0", "64", "64", "Retired"),
        ("a-b-c-P1-01", "0", "32", "32", None),
        ("a-b-c-P1-01", "1", "8", "16", "Installed"),
        ("a-b-c-P1-01", "yes", "1", "2", "Installed"),
        (None, "1", "4.5", "1", "Installed"),
    )
    source = estate(spark, project_vms=project_vms)
    weights = CapacityWeights(cpu=2, memory=1, monosite=10, bisite=100)
    expected = [
        ("P1-01", "Monosite", 6, 12.5, 245.0),
        ("P1-01", "Bisite", 8, 16.0, 3200.0),
        ("P1-01", None, 1, 2.0, 4.0),
        ("-", "Bisite", None, 1.0, None),
    ]
    assert_rows(reports.project_resource_summary(spark, source, weights), expected)
    assert steps.exclude_retired(spark, source, keep_unknown=True).count() == 6
    with pytest.raises(SparkRuntimeException, match="cannot parse vm_cpus"):
        reports.project_resource_summary(spark, source, strict=True).collect()
