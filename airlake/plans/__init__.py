"""Jobs over a folder of tables: reports, lake layers and loads."""
