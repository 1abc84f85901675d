"""Catalogue of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from surfrank.plans import (
    adjacency_job,
    audience_reach,
    campaign_accounts,
    commerce_graphs,
    coordinated_followers,
    follow_communities,
    follow_components,
    follow_cores,
    follow_events,
    follow_graph,
    follow_history,
    follow_suggestions,
    follow_triangles,
    legacy_adjacency,
    run_checkpoints,
    similar_audiences,
    suspicion,
)
from surfrank.streaming import jobs as streaming_jobs
from surfrank.streaming import rank_refresh

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "follows_rank": follow_graph.follows_rank,
    "top_ranked_accounts": follow_graph.top_ranked_accounts,
    "rank_to_tolerance": follow_graph.rank_to_tolerance,
    "rank_step": follow_graph.rank_step,
    "uniform_ranks": follow_graph.uniform_ranks,
    "rank_trace": follow_graph.rank_trace,
    "rank_unnormalized": follow_graph.rank_unnormalized,
    "rank_undamped": follow_graph.rank_undamped,
    "approx_rank": follow_graph.approx_rank,
    "rank_contributors": follow_graph.rank_contributors,
    "suspicion_rank": suspicion.suspicion_rank,
    "graph_vertices": follow_graph.graph_vertices,
    "out_degrees": follow_graph.out_degrees,
    "in_degrees": follow_graph.in_degrees,
    "dangling_accounts": follow_graph.dangling_accounts,
    "source_accounts": follow_graph.source_accounts,
    "isolated_accounts": follow_graph.isolated_accounts,
    "follow_graph_components": follow_components.follow_graph_components,
    "follow_cores": follow_cores.follow_cores,
    "follow_communities": follow_communities.follow_communities,
    "follow_graph_summary": follow_graph.follow_graph_summary,
    "degree_histogram": follow_graph.degree_histogram,
    "sink_edges": follow_graph.sink_edges,
    "write_rank_text": follow_graph.write_rank_text_job,
    "follow_suggestions": follow_suggestions.follow_suggestions,
    "similar_audiences": similar_audiences.similar_audiences,
    "suggestion_backtest": follow_suggestions.suggestion_backtest,
    "audience_reach": audience_reach.audience_reach,
    "campaign_accounts": campaign_accounts.campaign_accounts,
    "coordinated_followers": coordinated_followers.coordinated_followers,
    "mutual_follows": follow_triangles.mutual_follows,
    "two_hop_path_count": follow_triangles.two_hop_path_count,
    "follower_triangle_count": follow_triangles.follower_triangle_count,
    "triangles_per_account": follow_triangles.triangles_per_account,
    "approx_follower_triangles": follow_triangles.approx_follower_triangles,
    "approx_distinct_followers": follow_triangles.approx_distinct_followers,
    "copurchase_rank": commerce_graphs.copurchase_rank,
    "copurchase_graph_summary": commerce_graphs.copurchase_graph_summary,
    "copurchase_triangle_count": commerce_graphs.copurchase_triangle_count,
    "order_chain_rank": commerce_graphs.order_chain_rank,
    "order_chain_graph_summary": commerce_graphs.order_chain_graph_summary,
    "parse_adjacency_lines": adjacency_job.parse_adjacency_lines,
    "dedupe_adjacency": adjacency_job.dedupe_adjacency,
    "adjacency_edges": adjacency_job.adjacency_edges,
    "order_by_id_text": adjacency_job.order_by_id_text,
    "write_adjacency_text": adjacency_job.write_adjacency_text_job,
    "adjacency_rank_job": adjacency_job.adjacency_rank_job,
    "adjacency_text_rank": adjacency_job.adjacency_text_rank,
    "adjacency_snapshot_refresh": adjacency_job.adjacency_snapshot_refresh,
    "adjacency_rank_trace": adjacency_job.adjacency_rank_trace,
    "follows_to_adjacency_text": adjacency_job.follows_to_adjacency_text,
    "legacy_adjacency_rank": legacy_adjacency.legacy_adjacency_rank,
    "checkpoint_rank_delta": run_checkpoints.checkpoint_rank_delta,
    "dangling_mass": run_checkpoints.dangling_mass,
    "total_mass": run_checkpoints.total_mass,
    "lookup_ranks": run_checkpoints.lookup_ranks,
    "checkpoint_restart": run_checkpoints.checkpoint_restart,
    "rank_percentiles": run_checkpoints.rank_percentiles,
    "checkpoint_rank_quantiles": run_checkpoints.checkpoint_rank_quantiles,
    "graph_as_of": follow_events.graph_as_of,
    "follow_history": follow_history.follow_history,
    "rank_after_events": follow_events.rank_after_events,
    "rank_shift_after_events": follow_events.rank_shift_after_events,
    "follows_clean_load": follow_events.follows_clean_load,
    "stream_follow_upsert": streaming_jobs.stream_follow_upsert,
    "stream_rank_refresh": rank_refresh.stream_rank_refresh,
    "stream_follower_counts": streaming_jobs.stream_follower_counts,
    "stream_hourly_new_follows": streaming_jobs.stream_hourly_new_follows,
    "stream_adjacency_ingest": streaming_jobs.stream_adjacency_ingest,
    "stream_follows_dedup": streaming_jobs.stream_follows_dedup,
}
