"""Batch jobs over a folder of tables.

Every job here takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame; nothing is collected to the driver.
"""
