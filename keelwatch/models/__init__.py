"""Models trained on the monitor's historical data.

Each is trained with Spark, saved to a directory for scoring, and evaluated on a held-out period.
"""
