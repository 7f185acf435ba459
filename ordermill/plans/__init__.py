"""Entry points that run each job and report against a snapshot: each takes ``(spark, folder)`` and returns a DataFrame.

Plans that write, move or delete data use their own copy of the snapshot. Most plans have a reference SQL query
in ``sql/``, against which the tests check their results. ``catalogue.PLANS`` lists all plans.
"""
