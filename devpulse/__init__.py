"""devpulse: developer-activity analytics on Spark.

Archived code-hosting API responses (pull requests, commits, issues) are landed
as raw JSON documents, parsed into typed staging views, modelled as a
contributor dimension with pull-request and commit facts, and summarised into
weekly and monthly delivery metrics with declarative data-quality checks.

Every step is a Spark DataFrame transformation; there is no local engine.
"""

__version__ = "0.1.0"
