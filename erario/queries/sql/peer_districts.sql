WITH weights AS (
    SELECT ubigeo, anio, codigo, pim / sqrt(sum(pim::DOUBLE * pim) OVER (PARTITION BY ubigeo, anio)) AS weight
    FROM current_rows
    WHERE nivel_gobierno = 'M' AND length(ubigeo) = 6 AND tipo_gasto = 'f' AND acti_proy = '1'
        AND codigo IS NOT NULL AND pim > 0
), cosines AS (
    SELECT own.ubigeo, own.anio, peer.ubigeo AS peer_ubigeo, sum(own.weight * peer.weight) AS similarity
    FROM weights AS own
    JOIN weights AS peer
        ON own.anio = peer.anio AND own.codigo = peer.codigo
        AND left(own.ubigeo, 4) = left(peer.ubigeo, 4) AND own.ubigeo <> peer.ubigeo
    GROUP BY own.ubigeo, own.anio, peer.ubigeo
)
SELECT ubigeo, anio,
    (row_number() OVER (PARTITION BY ubigeo, anio ORDER BY round(similarity, 9) DESC, peer_ubigeo))::INTEGER AS pos,
    peer_ubigeo, similarity
FROM cosines
QUALIFY pos <= 3
