"""Multi-step jobs that write to an output folder.

Each job takes the target ``Load``, so jobs can be composed and published in a single commit::

    with new_load(spark, "/warehouse/spend") as load:
        star = load_warehouse(load, staged, blocklists)
        export_reports(load, star)
"""
