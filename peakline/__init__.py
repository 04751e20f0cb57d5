"""peakline: portfolio analytics over price histories, as Spark DataFrame jobs.

Layers:

- ``peakline.sources``: declared table schemas, raw price-file parsing and
  loading, text export.
- ``peakline.functions``: column expressions (price cleaning, class labels,
  text trimming, date layouts, scores, repeatable draws).
- ``peakline.operators``: DataFrame-to-DataFrame operators for the quote
  feed, per-asset series, portfolio backtests and allocation search.
- ``peakline.plans``: end-to-end jobs that also write their tables.
- ``peakline.streaming``: continuously updated versions of the load and
  series jobs.
- ``peakline.catalog``: every job as a function of (spark, data folder).
"""

__version__ = "0.1.0"
