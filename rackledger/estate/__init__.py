"""Domain logic over the raw tables: the estate's VMs, hosts, storage, services, owners, projects and readings.

Transformations take and return DataFrames and perform no I/O of their own.
"""
