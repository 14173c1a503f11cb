"""readerpulse: engagement analytics for a news app, built on Spark DataFrames.

Raw device, event and article records land as text. The library cleans them
into typed, de-duplicated tables, joins them into one event fact and computes
acquisition, engagement, retention and churn reports. Every step is a
``DataFrame -> DataFrame`` function so Catalyst can prune, push down and plan
the whole chain; only the I/O jobs trigger actions.
"""

__version__ = "0.1.0"
