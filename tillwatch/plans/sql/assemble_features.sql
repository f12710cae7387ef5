SELECT transactionid, isfraud, [coalesce(value, 0) FOR value IN [
    transactionamt, card1, card2, card3, card5, addr1, addr2, dist1, dist2, c1, c2, c4, c5, c6,
    c7, c8, c9, c10, c11, c12, c13, c14, d1, d2, d3, d4, d5, d10, d11, d15, v1, v3, v4, v6, v8,
    v11, v13, v14, v17, v20, v23, v26, v27, v30, v36, v37, v40, v41, v44, v47, v48, v54, v56,
    v59, v62, v65, v67, v68, v70, v76, v78, v80, v82, v86, v88, v89, v91, v107, v108, v111,
    v115, v117, v120, v121, v123, v124, v127, v129, v130, v136, v138, v139, v142, v147, v156,
    v160, v162, v165, v166, v169, v171, v173, v175, v176, v178, v180, v182, v185, v187, v188,
    v198, v203, v205, v207, v209, v210, v215, v218, v220, v221, v223, v224, v226, v228, v229,
    v234, v235, v238, v240, v250, v252, v253, v257, v258, v260, v261, v264, v266, v267, v271,
    v274, v277, v281, v283, v284, v285, v286, v289, v291, v294, v296, v297, v301, v303, v305,
    v307, v309, v310, v314, v320
]] AS features
FROM train_transaction
