-- uses: build_features
SELECT * FROM build_features
