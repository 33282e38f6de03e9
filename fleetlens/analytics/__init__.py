"""Batch analytics over the position history, implemented as DataFrame transformations.

All functions take unfiltered reports and follow these conventions unless documented otherwise:

* only active reports with non-null values in the required fields are included;
* jobs that follow a vehicle over time use its *track*: its reports deduplicated on ``id`` and ``lastupdate``,
  keeping the last one received;
* ids and other strings are compared exactly; dates and hours are in UTC; ``_ms`` columns are in milliseconds,
  and delays are in minutes.
"""
