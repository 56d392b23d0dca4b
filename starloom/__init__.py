"""starloom: consolidate two operational sales sources into a star schema and report on it.

The library is a set of functions from Spark DataFrames to Spark DataFrames:

* ``starloom.sources``   read the source databases, write CSV zones, load and open the warehouse;
* ``starloom.operators`` generic relational building blocks (union, first-row-per-key, joins, top-k);
* ``starloom.functions`` column expressions (date keys, labels, line amounts);
* ``starloom.plans``     the star-schema builders, reports, audits and the whole ETL job;
* ``starloom.streaming`` incremental maintenance of the fact and its reports from streams;
* ``starloom.jobs``      one ready-to-run job per report or load step, reading a source folder.
"""

__version__ = "0.1.0"
