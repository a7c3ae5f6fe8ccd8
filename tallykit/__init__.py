"""tallykit: word counts, windowed stream counts and k-means as Spark jobs.

Subpackages:

* ``functions`` - column expressions (tokenizing, distances, text rendering)
* ``sources``   - readers and writers for tables, text files, coordinate files
* ``operators`` - DataFrame-to-DataFrame building blocks (word counts, windows,
  k-means, sketches, data checks)
* ``streaming`` - Structured Streaming jobs built from the same operators
* ``plans``     - end-to-end jobs over a folder of tables, plus session and
  scratch-space helpers
"""

__version__ = "0.1.0"
