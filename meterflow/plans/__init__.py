"""The jobs: trip questions, grouped reports, quality reports, sketches, lake
loads, warehouse layouts, database loads and the rides dataset."""
