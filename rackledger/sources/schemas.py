"""Schema definitions for the source tables.

Sizes are in megabytes and timestamps have no time zone. `record_id` and `reading_id` identify a record within its
table; a redelivered record is an exact duplicate of the original row, including its ID.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    # Inventory exports: a VM is exported when first seen and intermittently afterwards.
    "vm_info": _table(
        record_id=BIGINT,
        vm_name=TEXT,
        power_state=TEXT,
        template_flag=TEXT,
        config_status=TEXT,
        change_version=TEXT,
        create_date=TIME,
        cpus=INT,
        memory_mb=BIGINT,
        boot_time=TIME,
        nics=INT,
        min_required_evc=TEXT,
        primary_ip_address=TEXT,
        resource_pool=TEXT,
        folder=TEXT,
        hw_version=TEXT,
        vm_path=TEXT,
        data_center=TEXT,
        cluster_name=TEXT,
        num_virtual_disks=INT,
        in_use_flag=TEXT,
        host_name=TEXT,
        os=TEXT,
        os_tools=TEXT,
        vm_monitoring=TEXT,
        network1=TEXT,
        object_id=TEXT,
        connection_state=TEXT,
        guest_state=TEXT,
        visdk_server=TEXT,
        tag_environment=TEXT,
        tag_location=TEXT,
        tag_monitoring=TEXT,
        tag_customer=TEXT,
        vm_unshared_mb=BIGINT,
        vm_memory_mb=BIGINT,
        vm_provisioned_mb=BIGINT,
        exported_at=TIME,
    ),
    # CPU, disk, network and tools records from the export; detail_kind is the discriminator column.
    "vm_details": _table(
        record_id=BIGINT,
        detail_kind=TEXT,
        vm_name=TEXT,
        cores_per_socket=INT,
        sockets=INT,
        disk_capacity_mb=BIGINT,
        ipv4_address=TEXT,
        tools_version=TEXT,
    ),
    # Physical hosts: num_cpu is the CPU count as a string, cpu_num the socket count, cpu_core the cores per socket.
    "host_info": _table(
        record_id=BIGINT,
        host_name=TEXT,
        host_cluster=TEXT,
        num_cpu=TEXT,
        manufacturer=TEXT,
        host_model=TEXT,
        cpu_num=INT,
        cpu_core=INT,
        host_memory_mb=BIGINT,
    ),
    # Storage host bus adapters (HBAs), listed by host.
    "host_adapters": _table(
        host_name=TEXT, device=TEXT, worldwide_name=TEXT, adapter_status=TEXT
    ),
    # Storage volumes.
    "datastores": _table(
        record_id=BIGINT,
        datastore_name=TEXT,
        address=TEXT,
        capacity_mb=BIGINT,
        free_space_mb=BIGINT,
        free_pct=INT,
    ),
    # Compute cluster reference data.
    "cluster_info": _table(
        record_id=BIGINT,
        cluster_name=TEXT,
        billing_function=TEXT,
        high_availability=TEXT,
        install_status=TEXT,
    ),
    # Server lifecycle records, from order to retirement.
    "server_lifecycle": _table(
        record_id=BIGINT,
        vm_name=TEXT,
        checked_out_date=TIME,
        hardware_status=TEXT,
        created_date=TIME,
        support_group=TEXT,
    ),
    # VMs allocated to projects, with their cluster's attributes.
    "project_vms": _table(
        vm_name=TEXT,
        project_ref=TEXT,
        high_availability=TEXT,
        vm_cpus=TEXT,
        vm_memory_gb=TEXT,
        install_status=TEXT,
    ),
    # Service-to-application-to-server mappings.
    "service_records": _table(
        record_id=BIGINT,
        server_name=TEXT,
        app_name=TEXT,
        service_name=TEXT,
        service_id=TEXT,
        child_service_ref=TEXT,
        parent_service_ref=TEXT,
        app_id=TEXT,
        app_class_name=TEXT,
        app_subtype=TEXT,
        service_criticality=TEXT,
        parent_offering_id=TEXT,
        service_sys_id=TEXT,
    ),
    # Hardware, server and offering items from the CMDB; item_class is the discriminator column.
    "config_items": _table(
        sys_id=TEXT,
        item_class=TEXT,
        item_name=TEXT,
        company=TEXT,
        environment=TEXT,
        display_company=TEXT,
        user_company=TEXT,
    ),
    # Company master data; company_cluster is a business grouping, unrelated to compute clusters.
    "companies": _table(
        sys_id=TEXT, company_name=TEXT, company_cluster=TEXT, company_code=TEXT
    ),
    # Energy readings of hosts and VMs, each covering interval_s seconds from measured_at.
    "sustainability": _table(
        reading_id=BIGINT,
        resource_name=TEXT,
        measured_at=TIME,
        received_at=TIME,
        interval_s=INT,
        energy_wh=BIGINT,
        co2_g=DOUBLE,
        cpu_pct=DOUBLE,
    ),
}

# Includes optional tables, which are required only by the jobs that read them.
ALL_SCHEMAS: dict[str, StructType] = SCHEMAS | {
    # Name history of renamed VMs; valid_to is null for the current name.
    "vm_name_history": _table(
        record_id=BIGINT, object_id=TEXT, vm_name=TEXT, valid_from=TIME, valid_to=TIME
    ),
}
