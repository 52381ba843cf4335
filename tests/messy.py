"""Generate a small synthetic infrastructure inventory with edge-case values in every column."""

import random
from datetime import datetime, timedelta

from tests.support import at

NON_ASCII = ["é", "\N{DESKTOP COMPUTER}", "\N{FULLWIDTH TILDE}"]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    *NON_ASCII,
    "x\t",
    "x\N{NO-BREAK SPACE}",
    "x\n",
    'a,"b"\\',
]
VM_NAMES = [
    f"prd-{role}-{number}" for role in ("web", "db") for number in range(20)
] + ["new-machine"] * 10
HOSTS = [f"hv{number}" for number in range(12)]
CLUSTERS = [f"CL-{number}" for number in range(9)]
DATASTORES = [f"DS {number}" for number in range(60)]
COMPANY_IDS = ["co0001", "CO0001 ", *[f"co000{number}" for number in range(2, 8)]]
COMPANY_NAMES = ["Alpha", "Beta", "Gamma Énergie", "Delta"]
SERVICES = [f"SVC{number}" for number in range(70)]
INTEGER_STRINGS = [
    "4",
    " 8 ",
    "+2",
    "-3",
    "007",
    "4.5",
    "n/a",
    "\t4",
    "4\n",
    "2147483647",
    "2147483648",
    "٤",
    "1e2",
    "NaN",
]
DECIMAL_STRINGS = [
    *INTEGER_STRINGS,
    ".5",
    "5.",
    "8E+00",
    "1e999",
    "1d",
    "0x10",
    "1,5",
    "Infinity",
    ".",
]
# Timestamps near both DST transitions in the test session's time zone, the Unix epoch, and the period boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 0, 0, 500000),
    datetime(1970, 1, 1, 0, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
]


class MessyDataGenerator(random.Random):
    def tables(self):
        return {
            "vm_info": self.records(260, self.export),
            "vm_details": self.records(300, self.detail),
            "host_info": self.records(40, self.host),
            "host_adapters": self.records(70, self.adapter, number=None),
            "datastores": self.records(60, self.datastore),
            "cluster_info": [self.cluster() for _ in range(14)],
            "server_lifecycle": [self.entry() for _ in range(70)],
            "project_vms": self.records(200, self.booking, number=None),
            "service_records": self.records(160, self.service),
            "config_items": [self.item(number) for number in range(130)],
            "companies": [self.company(sys_id) for sys_id in COMPANY_IDS],
            "sustainability": self.records(1500, self.reading, number="reading_id"),
            "vm_name_history": self.records(150, self.naming),
        }

    def records(self, count, row_factory, number="record_id"):
        record_ids = self.sample(range(-count, count * 9), count - 2) + [
            -(2**63),
            2**63 - 1,
        ]
        rows = [
            row_factory() | ({number: record_id} if number else {})
            for record_id in record_ids
        ]
        return rows + self.choices(rows, k=count // 8) + rows[:1] * 6

    def one(self, *values):
        return self.choice(values)

    def text(self, *values):
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_STRINGS)
        value = self.choice(values)
        return self.one(
            *[value] * 8, value.upper(), value.lower(), f"{value}  ", f" {value}"
        )

    def count(self):
        return self.one(None, 0, -1, 1, 1, 2, 2, 4, 16, 2**31 - 1)

    def size(self):
        return self.one(None, 0, -1, -1536, 1023, 1536, 4095, 4096, 16384, 2**40)

    def time(self):
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return at(
            hours=self.randrange(-900, 900, 3),
            microseconds=self.one(0, 0, 1, 1_800_000_000),
        )

    def host_name(self):
        return self.text(
            *[
                host + domain
                for host in HOSTS
                for domain in ("", ".a.example", " .b.example")
            ],
            ".x",
        )

    def export(self):
        datastore = self.text(*DATASTORES)
        return {
            "vm_name": self.text(*VM_NAMES),
            "power_state": self.text(
                *["poweredOn"] * 12, *["poweredOff"] * 12, "suspended"
            ),
            "template_flag": self.text("True", "False", "False"),
            "create_date": self.one(None, self.time(), at(days=-self.randrange(3000))),
            "cpus": self.count(),
            "nics": self.count(),
            "num_virtual_disks": self.count(),
            "folder": self.text("/a/b", "/A /b/", "a//c", "/", "/ /d", "/a/b/c/d/e"),
            "vm_path": self.text(
                *[f"[{datastore}] vm/[x].cfg"] * 5,
                f"{datastore}] vm",
                "] [x]",
                "[] vm",
                "vm.cfg",
            ),
            "data_center": self.text("DC1", "DC2"),
            "cluster_name": self.text(*CLUSTERS, "CL-unlisted"),
            "host_name": self.host_name(),
            "os": self.text(
                "Windows Server", "Red Hat Linux", "windows on RED HAT", "Other Unix"
            ),
            "os_tools": self.text("Windows Server", "Red Hat Linux"),
            "object_id": self.text(
                *[f"obj-{number}" for number in range(45)], *["obj-hot"] * 15
            ),
            "visdk_server": self.text("mgr.example", "mgr"),
            "tag_environment": self.text("Production", "Test"),
            "tag_monitoring": self.text(
                "a\r\nb",
                "a\rb",
                "a\nb",
                "#note",
                '"',
                '""',
                "\\",
                "\\N",
                "\N{BOM}x",
                "a\0b",
            ),
            "tag_customer": self.text(*COMPANY_NAMES),
            "vm_unshared_mb": self.size(),
            "vm_memory_mb": self.size(),
            "vm_provisioned_mb": self.size(),
            "exported_at": self.time(),
        }

    def naming(self):
        return {
            "object_id": self.text(
                *[f"obj-{number}" for number in range(10, 50)], *["obj-hot"] * 15
            ),
            "vm_name": self.text(*VM_NAMES),
            "valid_from": self.one(None, at(), self.time(), self.time()),
            "valid_to": self.one(None, at(), self.time(), self.time()),
        }

    def detail(self):
        addresses = [
            "192.0.2.1",
            "192.0.2.1 , 192.0.2.2",
            "192.0.2.02",
            "192.0.2.256",
            "0.0.0.0",
            "192.0.2.3\n",
        ]
        return {
            "detail_kind": self.text("cpu", "disk", "network", "tools") or "other",
            "vm_name": self.text(*VM_NAMES, "ghost"),
            "cores_per_socket": self.count(),
            "sockets": self.count(),
            "disk_capacity_mb": self.size(),
            "ipv4_address": self.text(*addresses),
            "tools_version": self.text(
                "12",
                "12.9",
                "012.09.0",
                "12.10.1",
                "12.9.4",
                "1.2.3.4",
                "1234567890",
                "12.",
            ),
        }

    def host(self):
        return {
            "host_name": self.host_name(),
            "host_cluster": self.text(*CLUSTERS[:4]),
            "num_cpu": self.text(*INTEGER_STRINGS),
            "manufacturer": self.text("Acme Inc.", "Acme", "vmware, Inc."),
            "host_model": self.text("RX-200-M5", "RX-", "Rack 740", "vmware7,1"),
            "cpu_num": self.one(None, -2, 2, 2, 2**31 - 1),
            "cpu_core": self.one(None, -8, 8, 8),
            "host_memory_mb": self.size(),
        }

    def adapter(self):
        return {
            "host_name": self.host_name() or "",
            "device": self.one(None, *[self.text("vmhba2", "vmhba10", "vmhba1")] * 3),
            "worldwide_name": self.one(None, self.text("w1", "w2")),
            "adapter_status": self.one(
                None, *[self.text("online", "online", "offline")] * 3
            ),
        }

    def datastore(self):
        return {
            "datastore_name": self.text(*DATASTORES),
            "address": self.text("nfs01", "n" * 20 + "B1", "é" * 20 + "b001ffff"),
            "capacity_mb": self.size(),
            "free_space_mb": self.size(),
            "free_pct": self.count(),
        }

    def cluster(self):
        return {
            "cluster_name": self.text(*CLUSTERS, "CL-planned"),
            "billing_function": self.text("Shared", "Dedicated"),
            "high_availability": self.text("0", "1", "yes"),
            "install_status": self.text("Installed", "Retired"),
        }

    def entry(self):
        return {
            "vm_name": self.text(*VM_NAMES, "gone"),
            "checked_out_date": self.one(None, self.time()),
            "hardware_status": self.text("Installed", "Retired", "Ordered"),
            "created_date": self.one(None, *[self.time()] * 5),
            "support_group": self.text("team-a", "team-b"),
        }

    def booking(self):
        return {
            "vm_name": self.text(*VM_NAMES),
            "project_ref": self.text(
                "a-b-c-P1-01",
                "x-y-z-P1-01",
                "a-b-c-P2-01-x",
                "a-b-c",
                "a-b-c-d",
                "a-b",
                "----",
            ),
            "high_availability": self.text("0", "1", "yes"),
            "vm_cpus": self.text(*INTEGER_STRINGS),
            "vm_memory_gb": self.text(*DECIMAL_STRINGS),
            "install_status": self.text("Installed", "Installed", "Retired"),
        }

    def service(self):
        return {
            "server_name": self.text(*VM_NAMES[25:], "ghost"),
            "app_name": self.text("App1", "App2"),
            "service_name": self.text("billing", "feed"),
            "service_id": self.text(*SERVICES),
            "child_service_ref": self.one(None, self.text(*SERVICES)),
            "parent_service_ref": self.one(None, None, self.text(*SERVICES)),
            "app_id": self.text("A1", "A2"),
            "service_criticality": self.text(
                "1 - critical", "2", "30", "4 - low", "4 - low", "5", "unrated"
            ),
            "parent_offering_id": self.text(*[f"item{number}" for number in range(20)]),
            "service_sys_id": self.text("sys9", "sys10", "Sys2"),
        }

    def item(self, number):
        return {
            "sys_id": f"item{number // 2}" if number % 2 else f"ITEM{number // 2} ",
            "item_class": self.text("hardware", "server", "server", "offering")
            or "other",
            "item_name": self.text(*VM_NAMES[:12], *HOSTS),
            "company": self.text(*COMPANY_IDS, "co0001", "co0099"),
            "environment": self.text("Shared", "Production"),
            "display_company": self.text(*COMPANY_NAMES),
            "user_company": self.text(*COMPANY_NAMES, "Nobody"),
        }

    def company(self, sys_id):
        cluster = self.one(None, self.text("North", "South"))
        return {
            "sys_id": sys_id,
            "company_name": self.text(*COMPANY_NAMES),
            "company_cluster": cluster,
        }

    def reading(self):
        misspelled_names = ["hv1.lan", "hv2.", "pr-web-1", "hé1"]
        resource_name = self.text(
            *VM_NAMES[:10], *HOSTS[:5], *["pool"] * 6, "new-machine", *misspelled_names
        )
        measured_at = self.time()
        is_low_cpu = resource_name and "WEB" in resource_name.upper()
        return {
            "resource_name": resource_name,
            "measured_at": self.one(None, *[measured_at] * 20),
            "received_at": measured_at + timedelta(hours=self.one(-1, 6, 48, 49, 240)),
            "interval_s": self.one(
                None, 0, -5, 1, 7, 3600, 86400, 86401, *[3600 * 2] * 12
            ),
            "energy_wh": self.one(None, -5, 0, 2**45, *[self.randrange(90, 110)] * 20),
            "co2_g": self.one(
                None, float("nan"), float("inf"), float("-inf"), -1.5, 2.25, 40.0
            ),
            "cpu_pct": self.one(
                None,
                float("nan"),
                -1.0,
                255.0,
                *[self.randrange(21 if is_low_cpu else 201) / 2] * 12,
            ),
        }
