"""loanlens: consumer-lending risk analytics on Spark.

The package turns four landed lending tables (applications, external bureau
credits, earlier applications and monthly card balances) into staged
relations, per-applicant rollups and three marts: application features, a
rule-based risk assessment and a lending decision guide. It also provides
data-quality checks, freshness monitoring, reusable analytics expressions,
reports, streaming variants of the rollups and checks, and a default
probability model.

Every transformation is a ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune, push down and
code-generate the whole chain. Only the sinks in :mod:`loanlens.plans`
trigger actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
