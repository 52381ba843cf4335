"""Spark jobs that clean, join and summarise the inventory of a virtual-machine estate."""
