"""Query plans: each function takes (spark, data_dir, ...) and returns a DataFrame.

The functions read the stored tables of ``data_dir`` (positions, messages,
places, country_names, count_updates) and declare their work with the
DataFrame API, so Catalyst prunes columns and pushes filters into the scans.
"""
