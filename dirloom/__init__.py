"""dirloom: Spark jobs that turn business-directory crawls into clean company tables.

The library reads a crawl's tables (run settings, the raw fetch log, parsed company
records, raw contact values and host rules), and rebuilds the directory scraper's data
work as DataFrame jobs: link discovery, field extraction from HTML and JSON-LD, contact
cleaning, first-wins deduplication, quarantine, run accounting and CSV export.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
