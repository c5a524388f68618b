"""assaylake: compound-potency analytics as Spark jobs.

Curates raw assay measurements into potency tables, assembles fingerprint
training sets, trains and scores Spark ML regressors, builds structure
similarity networks and replays optimiser acceptance policies. Every operator
is a DataFrame-to-DataFrame function; the jobs in ``assaylake.plans`` chain
them and write their stage tables.
"""

__version__ = "0.1.0"
