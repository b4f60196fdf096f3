"""emporium: an e-commerce marketplace warehouse built on Spark DataFrames.

Raw exports (orders, customers, line items, payments, reviews, products, sellers and a category
lookup) are staged, rolled up per order, joined into an order fact and four other marts, and
queried for revenue, delivery, review and customer-value metrics. Data-quality checks, a
streaming landing path and an incremental merge of the order fact sit beside them.

Layout:
    sources/     reading raw exports, seeding, publishing views and tables
    functions/   column expressions shared by the models
    operators/   DataFrame-to-DataFrame models: staging, rollups, marts, metrics, checks
    plans/       jobs of (spark, data_dir) that wire sources to operators
    streaming/   Structured Streaming versions of the order landing and daily revenue
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
