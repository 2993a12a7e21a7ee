"""Models and reports as ``DataFrame -> DataFrame`` functions.

SQL statements describing several of them (``<name>.sql``) sit beside the
modules; see ``basecamp.sql_files``.
"""
