"""gagetrail: calibration-record loading and reporting as Spark DataFrame jobs.

Workbook sheets, typed-in histories and upload sheets of measuring-instrument
("gage") calibrations are cleaned, validated, merged into gage, calibration and
reading tables, and reported on, with every step expressed as DataFrame
operations that partition across a cluster.
"""

__version__ = "0.1.0"
