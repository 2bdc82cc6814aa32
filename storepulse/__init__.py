"""storepulse: delivery-service and stock analytics for dark-store grocery
delivery, built on Spark DataFrames.

``storepulse.plans.jobs`` holds one job per report as a function of
``(spark, root)``; ``storepulse.operators`` the DataFrame operators under
them; ``storepulse.streaming`` the streaming jobs; ``storepulse.sources`` the
table, CSV, JDBC and versioned-table I/O.
"""

__version__ = "0.1.0"
