-- uses: resolve_peers
-- Which company has named which other as a peer.
SELECT DISTINCT target.cik AS src, peer.cik AS dst
FROM resolve_peers target JOIN resolve_peers peer USING (request_id)
WHERE target.peer_pos = 0 AND target.cik <> peer.cik
