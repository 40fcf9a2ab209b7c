"""DataFrame transformations.

A ``by`` argument lists the grouping columns, such as cause or model run. Each group is processed
independently, and no operator assumes that a group fits into a single task.
"""
