"""matchledger: a PySpark engine that turns landed sports-feed responses into a match history.

The package keeps every step a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function so jobs compose with ``DataFrame.transform`` and Catalyst sees one plan:

* ``functions``  - column expressions (score parsing, outcome rules, URL and message text)
* ``sources``    - table access, response decoding, landing fetches, JDBC copies
* ``operators``  - record conforming, key handling, selections and alerts
* ``plans``      - complete jobs: loads, history reports and feed monitoring
* ``streaming``  - Structured Streaming versions of the load and the monitors
"""

__version__ = "0.1.0"
