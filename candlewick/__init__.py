"""candlewick: market time-series analytics on Spark DataFrames.

Landed price files and API payloads become clean OHLCV bars; bars become
indicators, triple-barrier labels, scaled sequence datasets, model scores,
signals, orders and equity curves; live trade feeds become ten-tick signals.
Everything is a DataFrame transformation that spreads even a single long
series over many tasks (see :mod:`candlewick.operators.series`).
"""

__version__ = "0.1.0"
