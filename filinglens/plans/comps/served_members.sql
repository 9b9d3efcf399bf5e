-- uses: resolve_peers
-- The members of the requests whose target is known.
SELECT resolve_peers.*, requested_at
FROM resolve_peers JOIN pack_requests USING (request_id)
WHERE request_id IN (SELECT request_id FROM resolve_peers WHERE peer_pos = 0 AND is_known)
