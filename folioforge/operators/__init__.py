"""DataFrame-to-DataFrame transforms over long-format tables with any number of portfolios.

To handle data skew, windows and collected lists only span groups of bounded size, usually bounded
by the calendar, such as one ticker's days or one portfolio's months. Operations over all of a
portfolio's tickers or all of a ticker's holders use an aggregate with map-side combining, a top-k
that Spark limits before the shuffle, or the helpers in ``skew`` and ``ranking``.

Most transforms are lazy. Those that reuse an expensive result call ``materialize`` on it first.
"""
