"""DataFrame-to-DataFrame operators over meter readings, reports and topology.

All meters live in one DataFrame and the meter id is a grouping key. No
operator loops over meters or collects readings to the Spark driver.
"""
