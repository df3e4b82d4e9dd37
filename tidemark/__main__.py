"""Run one job over a folder of input tables from the command line.

    python -m tidemark insights /data/market --out /data/out/insights
    python -m tidemark dashboard_cards /data/market --show 20

Jobs that keep checkpoints or write tables use ``--shared`` (or the
session's ``spark.checkpoint.dir``) as their shared folder.
"""

from __future__ import annotations

import argparse

from tidemark.plans import analysis, ingest, outputs, signals, tuning
from tidemark.session import build_session
from tidemark.streaming import bars, deployment, jobs, late

JOBS = {
    "decode_quote_messages": signals.decode_quote_messages,
    "decode_news_messages": signals.decode_news_messages,
    "quarantine_quote_messages": signals.quarantine_quote_messages,
    "quarantine_news_messages": signals.quarantine_news_messages,
    "lexicon_overlay": signals.lexicon_overlay,
    "score_headlines": signals.score_headlines,
    "score_headlines_phrases": signals.score_headlines_phrases,
    "sentiment_shares": signals.sentiment_shares,
    "score_documents": signals.score_documents,
    "score_with_scorer": signals.score_with_scorer,
    "window_sentiment": signals.window_sentiment,
    "window_prices": signals.window_prices,
    "fused_windows": signals.fused_windows,
    "composite_score": signals.composite_score,
    "composite_signal": signals.composite_signal,
    "insights": signals.insights,
    "watchlist_tickers": ingest.watchlist_tickers,
    "watchlist_filter": ingest.watchlist_filter,
    "complete_bars": ingest.complete_bars,
    "latest_bar": ingest.latest_bar,
    "previous_close_lookup": ingest.previous_close_lookup,
    "quote_momentum": ingest.quote_momentum,
    "quote_snapshots": ingest.quote_snapshots,
    "quote_ingest": ingest.quote_ingest,
    "normalize_articles": ingest.normalize_articles,
    "article_uid": ingest.article_uid,
    "quarantine_article_payloads": ingest.quarantine_article_payloads,
    "dedup_articles": ingest.dedup_articles,
    "dedup_articles_per_ticker": ingest.dedup_articles_per_ticker,
    "encode_news_records": ingest.encode_news_records,
    "news_ingest": ingest.news_ingest,
    "insights_from_raw_captures": ingest.insights_from_raw_captures,
    "watchlist_insights": ingest.watchlist_insights,
    "encode_insight_records": outputs.encode_insight_records,
    "insight_history_write": outputs.insight_history_write,
    "insight_fanout": outputs.insight_fanout,
    "latest_insights": outputs.latest_insights,
    "recent_insights": outputs.recent_insights,
    "sentiment_trend": outputs.sentiment_trend,
    "momentum_trend": outputs.momentum_trend,
    "signal_feed": outputs.signal_feed,
    "signal_summary": outputs.signal_summary,
    "dashboard_cards": outputs.dashboard_cards,
    "dashboard_refresh": outputs.dashboard_refresh,
    "insights_job": jobs.insights_job,
    "stream_insights": jobs.stream_insights,
    "stream_insights_live": jobs.stream_insights_live,
    "stream_restart": jobs.stream_restart,
    "stream_window_sentiment": jobs.stream_window_sentiment,
    "stream_window_prices": jobs.stream_window_prices,
    "stream_score_headlines": jobs.stream_score_headlines,
    "stream_quote_ingest": jobs.stream_quote_ingest,
    "stream_dedup_articles": jobs.stream_dedup_articles,
    "stream_late_rows": late.stream_late_rows,
    "stream_quarantine_messages": jobs.stream_quarantine_messages,
    "stream_signal_alerts": jobs.stream_signal_alerts,
    "captures_to_dashboard": deployment.captures_to_dashboard,
    "lexicon_term_impact": analysis.lexicon_term_impact,
    "ticker_watermark_lag": analysis.ticker_watermark_lag,
    "daily_ticker_report": analysis.daily_ticker_report,
    "signal_backtest": analysis.signal_backtest,
    "explain_signals": analysis.explain_signals,
    "minute_bar_history": bars.minute_bar_history,
    "tune_signal_weights": tuning.tune_signal_weights,
    "train_headline_scorer": tuning.train_headline_scorer,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--shared", help="shared folder for checkpoints and written tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tidemark-{args.job}", master=args.master)
    if args.shared:
        spark.sparkContext.setCheckpointDir(args.shared)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
