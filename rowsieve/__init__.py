"""rowsieve: clean, quarantine, audit and publish e-commerce landing data with Spark.

The library reads raw customer, order and order-item records as text, applies
ordered validation rules (every rejected row goes to a quarantine table with
the first rule it failed), audits the clean tables against their declared
constraints, publishes six tables all together or not at all, and serves
analytics and data-quality views over them.

Everything is expressed with Spark DataFrame operations so that Catalyst plans
the work; see ``rowsieve.plans`` for the jobs and ``rowsieve.functions`` for the
column-level parsing rules.
"""

from rowsieve.settings import EtlSettings

__all__ = ["EtlSettings"]
