"""tagloom: user-profile tagging jobs on Spark.

Infers each user's resident and active cities from weighted evidence
(phone prefixes, flight legs, location pings, birth and invoice
addresses), tags travel frequency from flown segments, loads lookup
tables from text files and workbooks, publishes results through a
row-count-guarded table swap, and monitors table freshness and log
errors.  Every operator is a DataFrame -> DataFrame function.
"""

__version__ = "0.1.0"
